"""Entry point for ``python -m splicemill`` and ``spark-submit``."""

from splicemill.cli import main

if __name__ == "__main__":
    main()
