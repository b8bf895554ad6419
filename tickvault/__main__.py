"""CLI entry point. Run ``python -m tickvault`` or pass this file to ``spark-submit``."""

from tickvault.cli import main

if __name__ == "__main__":
    main()
