"""CLI entry point: run ``python -m rollmatch``, or pass this file to ``spark-submit``."""

import sys

from rollmatch.cli import main

sys.exit(main())
