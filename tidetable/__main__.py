"""Entry point for ``python -m tidetable`` and ``spark-submit``."""

import sys

from tidetable.cli import main

if __name__ == "__main__":
    sys.exit(main())
