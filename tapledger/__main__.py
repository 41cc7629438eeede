"""Entry point for ``python -m tapledger`` and for ``spark-submit``."""

import sys

from tapledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
