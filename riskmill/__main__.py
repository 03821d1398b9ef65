"""Entry point for ``python -m riskmill``."""

from riskmill.cli import main

if __name__ == "__main__":
    main()
