"""Entry point for `python -m segmentkit` and `spark-submit`."""

from segmentkit.cli import main

if __name__ == "__main__":
    main()
