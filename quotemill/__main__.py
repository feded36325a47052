"""Entry point for ``python -m quotemill``. This file can also be passed to ``spark-submit``."""

import sys

from quotemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
