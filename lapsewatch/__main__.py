"""CLI entry point for `python -m lapsewatch` and `spark-submit`."""

from lapsewatch.cli.main import main

if __name__ == "__main__":
    main()
