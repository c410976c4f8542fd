"""CLI entry point for ``python -m roadledger`` and ``spark-submit``."""

import sys

from roadledger.cli import main

sys.exit(main())
