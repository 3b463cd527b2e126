"""CLI entry point for ``python -m phasorlake`` and ``spark-submit``."""

from phasorlake.cli import main

main()
