"""Command-line interface: ``python -m tillmark.llm <job> --input <folder> [--output <folder>]``."""

from tillmark.cli import main
from tillmark.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
