"""CLI entry point for ``python -m flocklens`` and ``spark-submit``."""

from flocklens.cli import main

main()
