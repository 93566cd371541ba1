"""Entry point for ``python -m varve``."""

import sys

from varve.cli import main

if __name__ == "__main__":
    sys.exit(main())
