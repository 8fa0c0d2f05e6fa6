"""Entry point for ``python -m tallyroute`` and ``spark-submit``."""

from tallyroute.cli import main

if __name__ == "__main__":
    main()
