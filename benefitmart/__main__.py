"""Entry point for ``python -m benefitmart`` and for ``spark-submit``."""

import sys

from benefitmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
