"""CLI entry point. Run `python -m gridmart`, or pass this file to spark-submit."""

from gridmart.cli import main

if __name__ == "__main__":
    main()
