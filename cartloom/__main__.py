"""CLI entry point: ``python -m cartloom`` or ``spark-submit cartloom/__main__.py``."""

from cartloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
