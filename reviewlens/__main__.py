"""Entry point for ``python -m reviewlens`` and ``spark-submit``."""

import sys

from reviewlens.cli import main

sys.exit(main())
