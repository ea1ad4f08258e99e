"""Entry point for ``python -m freightlens`` and ``spark-submit``."""

from freightlens.plans.main import main

if __name__ == "__main__":
    main()
