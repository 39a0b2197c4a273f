"""Entry point for ``python -m eventmart`` and ``spark-submit``."""

import sys

from eventmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
