"""Entry point for ``python -m ordertally`` and for ``spark-submit``."""

from ordertally.cli import main

if __name__ == "__main__":
    main()
