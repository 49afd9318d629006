"""The entry point for ``python -m traitforge`` and for ``spark-submit``."""

from traitforge.cli import main

if __name__ == "__main__":
    main()
