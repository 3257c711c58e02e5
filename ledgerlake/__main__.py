"""Entry point for ``python -m ledgerlake`` and for ``spark-submit``."""

from ledgerlake.cli import main

if __name__ == "__main__":
    main()
