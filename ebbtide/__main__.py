"""Entry point for ``python -m ebbtide`` and ``spark-submit``."""

from ebbtide.cli import main

if __name__ == "__main__":
    main()
