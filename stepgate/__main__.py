"""Entry point for `python -m stepgate` and for `spark-submit`."""

import sys

from stepgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
