"""CLI entry point for ``python -m tellerhouse`` and ``spark-submit``."""

from tellerhouse.cli import main

if __name__ == "__main__":
    main()
