"""Entry point for `python -m leasetally` and for `spark-submit`."""

import sys

from leasetally.cli import main

sys.exit(main())
