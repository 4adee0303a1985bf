"""Entry point for ``python -m wirefold`` and ``spark-submit wirefold/__main__.py``."""

import sys

from wirefold.cli import main

if __name__ == "__main__":
    sys.exit(main())
