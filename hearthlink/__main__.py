"""Entry point for ``python -m hearthlink`` and spark-submit."""

from hearthlink.cli import main

if __name__ == "__main__":
    main()
