"""Entry point for ``python -m yardcast`` and for ``spark-submit``."""

from yardcast.cli import main

if __name__ == "__main__":
    main()
