"""CLI entry point for `python -m pricelake` and `spark-submit pricelake/__main__.py`."""

from pricelake.cli import main

if __name__ == "__main__":
    main()
