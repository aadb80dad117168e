"""Entry point for `python -m cartlight` and spark-submit."""

import sys

from cartlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
