"""Command-line entry point for the text jobs: ``python -m liftlab.llm``."""

from liftlab.cli import main
from liftlab.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
