"""`python -m cardmill.llm`: the corpus jobs on the command line."""

from cardmill.cli import main
from cardmill.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([__package__]))
