"""CLI entry point for ``python -m axlemart`` and ``spark-submit``."""

from axlemart.cli import main

if __name__ == "__main__":
    main()
