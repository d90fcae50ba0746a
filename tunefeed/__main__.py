import sys

from tunefeed.cli import main

main(sys.argv[1:])
