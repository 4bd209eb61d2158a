"""Entry point. Run ``python -m stormledger`` or pass this file to spark-submit."""

import sys

from stormledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
