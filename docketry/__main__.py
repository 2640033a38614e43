"""Run a job with ``python -m docketry COMMAND``, or pass this file to ``spark-submit``."""

from docketry.cli.main import main

if __name__ == "__main__":
    main()
