import sys

from takthouse.cli import main

sys.exit(main())
