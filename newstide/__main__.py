"""Entry point for ``python -m newstide`` and ``spark-submit``."""

import sys

from newstide.cli import main

if __name__ == "__main__":
    sys.exit(main())
