"""Entry point for ``python -m tablefeed`` and ``spark-submit``."""

from tablefeed.cli import main

if __name__ == "__main__":
    main()
