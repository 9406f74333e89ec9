"""Run the CLI via `python -m lendspark` or spark-submit."""

from lendspark.cli import main

if __name__ == "__main__":
    main()
