"""CLI entry point for `python -m tenderlake` and spark-submit."""

from tenderlake.cli import main

if __name__ == "__main__":
    main()
