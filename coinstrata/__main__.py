"""CLI entry point for ``python -m coinstrata``."""

import sys

from coinstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
