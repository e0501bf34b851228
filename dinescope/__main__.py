import sys

from dinescope.cli import main

sys.exit(main())
