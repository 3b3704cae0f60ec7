"""``python -m starloom.llm <command> --help`` lists the options of a corpus query."""

from starloom.cli import main, discover_queries
from starloom.llm import queries

if __name__ == "__main__":
    main(offered=discover_queries(queries))
