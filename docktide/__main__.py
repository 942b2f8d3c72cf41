"""CLI entry point. Run `python -m docktide` or pass this file to `spark-submit`."""

import sys

from docktide.cli import main

if __name__ == "__main__":
    sys.exit(main())
