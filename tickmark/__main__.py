"""Entry point for spark-submit and `python -m tickmark`."""

from tickmark.cli import main

if __name__ == "__main__":
    main()
