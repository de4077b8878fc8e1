"""Entry point for ``python -m changeloom`` and ``spark-submit``."""

from changeloom.cli.main import main

if __name__ == "__main__":
    main()
