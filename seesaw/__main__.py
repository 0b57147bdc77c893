"""CLI entry point: ``python -m seesaw`` or ``spark-submit seesaw/__main__.py``."""

from seesaw.cli import main

main()
