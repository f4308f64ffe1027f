"""The entry point for `python -m starloom.llm`."""

from starloom.llm.cli import main

if __name__ == "__main__":
    main()
