"""Entry point for ``python -m openbell``."""

from openbell.cli import main

if __name__ == "__main__":
    main()
