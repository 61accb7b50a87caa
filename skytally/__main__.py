"""CLI entry point. Run `python -m skytally` or pass this file to spark-submit."""

from skytally.cli import main

if __name__ == "__main__":
    main()
