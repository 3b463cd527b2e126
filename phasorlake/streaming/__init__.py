"""Structured Streaming jobs whose results do not depend on how the input is batched."""
