"""CLI entry point for ``python -m squallmark`` and ``spark-submit``."""

import sys

from squallmark.cli import main

sys.exit(main())
