"""CLI entry point for ``python -m milemarker`` and ``spark-submit``."""

import sys

from milemarker.cli import main

if __name__ == "__main__":
    sys.exit(main())
