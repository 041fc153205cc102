"""Entry point for `python -m matchmart` and `spark-submit`."""

from matchmart.cli import main

if __name__ == "__main__":
    main()
