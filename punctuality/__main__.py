"""Entry point for ``python -m punctuality``; can also be passed to ``spark-submit``."""

from punctuality.cli import main

if __name__ == "__main__":
    main()
