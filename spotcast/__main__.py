"""Entry point for ``python -m spotcast`` and ``spark-submit spotcast/__main__.py``."""

from spotcast.cli import main

if __name__ == "__main__":
    main()
