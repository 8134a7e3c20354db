"""CLI entry point for the corpus queries: `python -m tickwright.llm <query> <folder> [options]`."""

from tickwright.cli import main
from tickwright.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
