"""CLI entry point for `python -m moodline` and `spark-submit`."""

from moodline.cli import main

if __name__ == "__main__":
    main()
