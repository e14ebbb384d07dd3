"""CLI entry point for ``python -m trendlens`` and ``spark-submit``."""

from trendlens.cli import main

if __name__ == "__main__":
    main()
