"""Entry point for ``python -m geomerge`` and for ``spark-submit``."""

from geomerge.cli import main

if __name__ == "__main__":
    main()
