"""Entry point for ``python -m cartlight`` and ``spark-submit``."""

from cartlight.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
