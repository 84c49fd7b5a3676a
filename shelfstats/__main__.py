"""Entry point for ``python -m shelfstats`` and ``spark-submit``."""

import sys

from shelfstats.cli import main

if __name__ == "__main__":
    sys.exit(main())
