"""CLI entry point for `python -m flockhouse` and spark-submit."""

import sys

from flockhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
