"""Entry point for ``python -m equipoise`` and ``spark-submit``."""

import sys

from equipoise.cli import main

if __name__ == "__main__":
    sys.exit(main())
