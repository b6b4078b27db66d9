"""Entry point for ``python -m liftlab`` and ``spark-submit``."""

from liftlab.cli import main

if __name__ == "__main__":
    main()
