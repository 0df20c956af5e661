"""Run a corpus query from the command line: ``python -m fraudsieve.llm <query> --data-dir <folder>``."""

from fraudsieve.cli import main
from fraudsieve.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
