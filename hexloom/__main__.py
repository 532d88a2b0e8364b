"""CLI entry point for ``python -m hexloom`` and ``spark-submit``."""

from hexloom.cli import main

if __name__ == "__main__":
    main()
