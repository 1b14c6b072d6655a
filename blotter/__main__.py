"""CLI entry point: ``python -m blotter --help``."""

from blotter.cli import main

main()
