"""Entry point for ``python -m strongroom`` and ``spark-submit``."""

from strongroom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
