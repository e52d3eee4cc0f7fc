"""CLI entry point for ``python -m gatewind`` and ``spark-submit gatewind/__main__.py``."""

from gatewind.cli import main

if __name__ == "__main__":
    main()
