import sys

from shoplake.cli import main

sys.exit(main())
