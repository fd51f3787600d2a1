"""Command-line entry point for the text jobs."""

from cartlight.cli import main
from cartlight.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs]))
