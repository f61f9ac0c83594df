"""CLI entry point. Run with ``python -m gavel``, or pass this file to spark-submit."""

from gavel.cli import main

if __name__ == "__main__":
    main()
