from metricframe.cli import discover_jobs, main
from metricframe.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs(jobs), program="python -m metricframe.llm")
