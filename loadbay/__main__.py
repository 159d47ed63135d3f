"""CLI entry point for ``python -m loadbay`` and ``spark-submit``."""

import sys

from loadbay.cli import main

sys.exit(main())
