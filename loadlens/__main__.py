"""CLI entry point for ``python -m loadlens`` and ``spark-submit``."""

from loadlens.cli import main

main()
