"""CLI entry point: run ``python -m duebook`` or pass this file to ``spark-submit``."""

import sys

from duebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
