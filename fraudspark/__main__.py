"""Entry point for ``python -m fraudspark``."""

import sys

from fraudspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
