"""Entry point for ``python -m sunledger`` and ``spark-submit``."""

import sys

from sunledger.cli import main

sys.exit(main())
