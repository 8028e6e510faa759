"""CLI entry point for `python -m playshelf` and spark-submit."""

from playshelf.cli import main

if __name__ == "__main__":
    main()
