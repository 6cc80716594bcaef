"""Run a corpus job with `python -m cartcast.llm`."""

from cartcast.llm.cli import main

main()
