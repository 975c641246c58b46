"""Run a job with ``python -m tabvote``, or by passing this file to spark-submit."""

import sys

from tabvote.cli import main

sys.exit(main())
