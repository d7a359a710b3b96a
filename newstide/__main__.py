"""Entry point for ``python -m newstide`` and ``spark-submit``."""

from newstide.cli import main

if __name__ == "__main__":
    main()
