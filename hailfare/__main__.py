"""Command-line entry point."""

import sys

from hailfare.cli import main

if __name__ == "__main__":
    sys.exit(main())
