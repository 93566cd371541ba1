"""Entry point for ``spark-submit``, which cannot run a module. Takes the same arguments as ``python -m varve``."""

import sys

from varve.cli import main

if __name__ == "__main__":
    sys.exit(main())
