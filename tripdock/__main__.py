"""Entry point for ``python -m tripdock``."""

from tripdock.cli import main

main()
