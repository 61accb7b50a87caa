"""CLI entry point for `python -m skytally.llm` and `spark-submit`."""

from skytally.llm.cli import main

if __name__ == "__main__":
    main()
