"""Entry point for ``python -m seatmeter`` and ``spark-submit``."""

import sys

from seatmeter.cli import main

if __name__ == "__main__":
    sys.exit(main())
