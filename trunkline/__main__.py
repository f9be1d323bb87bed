"""Entry point for `python -m trunkline` and `spark-submit`."""

import sys

from trunkline.cli import main

if __name__ == "__main__":
    sys.exit(main())
