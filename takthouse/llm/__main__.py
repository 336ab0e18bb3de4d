import sys

from takthouse.cli import main
from takthouse.llm import jobs

sys.exit(main(modules=[jobs]))
