"""CLI entry point. Run ``python -m airmerge`` or pass this file to ``spark-submit``."""

from airmerge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
