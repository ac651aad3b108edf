import sys

from seismicspark.cli import main

sys.exit(main())
