"""Command-line interface for corpus jobs: ``python -m yardcast.llm JOB DATA_DIR [options]``."""

from yardcast.cli import main
from yardcast.llm import jobs
from yardcast.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
