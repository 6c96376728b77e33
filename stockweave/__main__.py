"""Entry point for ``python -m stockweave`` and ``spark-submit``."""

from stockweave.cli import main

if __name__ == "__main__":
    main()
