"""Expressions shared by the operators, composed from Spark's built-in functions.

The byte-level decoders (``wire``, ``config``, ``layout``, ``units``) build SQL strings. A decoder
has hundreds of expression nodes, and the Column API makes several JVM calls per node, which adds
seconds to every query and micro-batch. The other modules return Columns.
"""
