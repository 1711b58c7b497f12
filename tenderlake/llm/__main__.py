"""CLI entry point for the corpus operators: `python -m tenderlake.llm`."""

from tenderlake.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
