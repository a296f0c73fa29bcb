"""CLI entry point for `python -m cardmill` and spark-submit."""

from cardmill.cli import main

if __name__ == "__main__":
    main()
