"""Entry point for ``python -m daytrail``; see ``daytrail.cli``."""

import sys

from daytrail.cli import main

sys.exit(main())
