"""Entry point for `python -m cartcast` and spark-submit."""

from cartcast.cli import main

main()
