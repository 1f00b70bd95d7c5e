"""Entry point for ``python -m cyclewatch`` and ``spark-submit``."""

import sys

from cyclewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
