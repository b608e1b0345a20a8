"""Entry point for ``python -m feedwright`` and for spark-submit."""

from feedwright.cli import main

if __name__ == "__main__":
    main()
