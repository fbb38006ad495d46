"""CLI entry point: ``python -m lapsewatch --help``."""

from lapsewatch.cli import main

main()
