"""Command-line entry point: `python -m ordermart --help`."""

import sys

from ordermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
