"""Entry point of `python -m tourcube`, and the file to hand to `spark-submit`."""

from tourcube.cli import main

if __name__ == "__main__":
    main()
