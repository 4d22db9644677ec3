"""CLI entry point for ``python -m caskwork`` and ``spark-submit``."""

from caskwork.cli import main

main()
