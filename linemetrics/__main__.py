"""Entry point for ``python -m linemetrics`` and ``spark-submit linemetrics/__main__.py``."""

import sys

from linemetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
