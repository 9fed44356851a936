"""Run a job with `python -m starloom`, or pass this file to spark-submit."""

from starloom.cli import main

if __name__ == "__main__":
    main()
