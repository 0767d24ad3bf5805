"""``python -m candlewick``: see :mod:`candlewick.cli`."""

from candlewick.cli import main

main()
