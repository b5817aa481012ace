"""Entry point for ``python -m pulsemart`` and ``spark-submit``."""

from pulsemart.cli import main

if __name__ == "__main__":
    main()
