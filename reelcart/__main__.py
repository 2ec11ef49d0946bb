import sys

from reelcart.cli import main

sys.exit(main())
