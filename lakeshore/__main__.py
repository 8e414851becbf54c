import sys

from lakeshore.cli import main

sys.exit(main())
