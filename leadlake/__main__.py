"""CLI entry point for ``python -m leadlake`` and ``spark-submit``."""

import sys

from leadlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
