"""The entry point for `python -m starloom` and for spark-submit."""

import sys

from starloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
