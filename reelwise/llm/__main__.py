"""Run a corpus job: `python -m reelwise.llm JOB --input-dir IN --output-dir OUT`."""

from reelwise.cli import discover_jobs, main
from reelwise.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
