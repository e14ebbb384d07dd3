"""CLI entry point for ``python -m trendlens.llm`` and ``spark-submit``."""

from trendlens.llm.cli import main

if __name__ == "__main__":
    main()
