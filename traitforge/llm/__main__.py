"""CLI entry point for the corpus jobs: ``python -m traitforge.llm``."""

from traitforge.cli import main
from traitforge.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
