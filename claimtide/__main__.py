"""Entry point for ``python -m claimtide`` and ``spark-submit``."""

from claimtide.cli import main

if __name__ == "__main__":
    main()
