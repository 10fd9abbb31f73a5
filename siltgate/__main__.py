import sys

from siltgate.cli import main

sys.exit(main())
