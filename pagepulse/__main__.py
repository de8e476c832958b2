"""CLI entry point: ``python -m pagepulse`` or ``spark-submit pagepulse/__main__.py``."""

from pagepulse.cli import main

if __name__ == "__main__":
    main()
