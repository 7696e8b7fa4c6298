"""Entry point for ``python -m skuloom`` and ``spark-submit``."""

from skuloom.cli import main

if __name__ == "__main__":
    main()
