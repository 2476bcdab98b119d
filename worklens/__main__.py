"""CLI entry point for ``python -m worklens`` and ``spark-submit``."""

import sys

from worklens.cli import main

if __name__ == "__main__":
    sys.exit(main())
