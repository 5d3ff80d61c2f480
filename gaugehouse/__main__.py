"""CLI entry point for ``python -m gaugehouse`` and ``spark-submit``."""

from gaugehouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
