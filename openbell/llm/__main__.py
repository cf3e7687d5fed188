"""CLI entry point for the corpus jobs: ``python -m openbell.llm COMMAND --input FOLDER --output FOLDER``."""

from openbell import cli, llm
from openbell.llm import jobs

if __name__ == "__main__":
    cli.main(package=llm, modules=[jobs])
