"""Entry point for `python -m weirline` and for spark-submit."""

import sys

from weirline.cli import main

if __name__ == "__main__":
    sys.exit(main())
