"""Entry point for running the package with ``python -m ticketlake`` or ``spark-submit``."""

import sys

from ticketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
