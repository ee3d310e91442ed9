import sys

from buyerlens.cli import main

sys.exit(main())
