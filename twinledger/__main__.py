"""Command-line entry point for ``python -m twinledger``."""

from twinledger.cli import main

if __name__ == "__main__":
    main()
