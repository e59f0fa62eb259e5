"""CLI entry point. Run as `python -m txnlake`, or pass this file to spark-submit."""

import sys

from txnlake.cli import main

sys.exit(main())
