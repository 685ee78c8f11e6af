"""Run a corpus job from the command line: ``python -m tallyloom.llm JOB ARGUMENTS``."""

from tallyloom.__main__ import get_module_jobs, main
from tallyloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
