"""Entry point for corpus jobs: ``python -m blotter.llm JOB FOLDER [options]``."""

from blotter.cli import main
from blotter.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="blotter.llm")
