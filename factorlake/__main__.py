"""Entry point for ``python -m factorlake`` and ``spark-submit``."""

from factorlake.cli import main

main()
