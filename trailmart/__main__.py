"""Entry point for `python -m trailmart` and `spark-submit`."""

from trailmart.cli import main

if __name__ == "__main__":
    main()
