"""CLI entry point for ``python -m reelmart`` and ``spark-submit``."""

from reelmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
