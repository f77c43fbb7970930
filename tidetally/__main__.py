"""CLI entry point for `python -m tidetally` and spark-submit."""

from tidetally.cli import main

if __name__ == "__main__":
    main()
