"""CLI entry point for `python -m paperlake` and spark-submit."""

import sys

from paperlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
