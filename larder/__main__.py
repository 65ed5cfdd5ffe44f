"""CLI entry point for ``python -m larder``."""

from larder.cli import main

if __name__ == "__main__":
    main()
