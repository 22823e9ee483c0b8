"""Entry point for running the corpus commands with ``python -m strongroom.llm``."""

from strongroom.llm.cli import main

if __name__ == "__main__":
    main()
