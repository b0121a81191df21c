"""Entry point for ``python -m evenkeel`` and for ``spark-submit``."""

from evenkeel.cli import main

main()
