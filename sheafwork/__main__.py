"""Entry point for ``python -m sheafwork`` and for ``spark-submit``."""

import sys

from sheafwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
