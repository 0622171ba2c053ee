"""CLI entry point: run ``python -m stopclock``, or pass this file to spark-submit."""

import sys

from stopclock.cli import main

sys.exit(main())
