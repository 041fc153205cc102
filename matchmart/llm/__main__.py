"""Command-line entry point for the corpus queries: `python -m matchmart.llm COMMAND DATA`."""

from matchmart.cli import main
from matchmart.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
