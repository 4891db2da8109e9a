"""Entry point for ``python -m fragledger`` and ``spark-submit``."""

from fragledger.cli import main

if __name__ == "__main__":
    main()
