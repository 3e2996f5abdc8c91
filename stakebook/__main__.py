"""Entry point for ``python -m stakebook`` and ``spark-submit``."""

import sys

from stakebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
