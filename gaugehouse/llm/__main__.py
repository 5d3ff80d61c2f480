"""CLI entry point for corpus jobs: ``python -m gaugehouse.llm <job> --source <dir> [options]``."""

from gaugehouse.cli import main
from gaugehouse.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
