import sys

from postsieve.cli import main

sys.exit(main())
