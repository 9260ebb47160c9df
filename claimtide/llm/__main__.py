"""Command-line entry point for the corpus jobs."""

from claimtide.cli import main
from claimtide.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
