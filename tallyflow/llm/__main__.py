"""Run a corpus query on stored tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyflow.llm import queries
from tallyflow.session import build_session
from tallyflow.sinks.files import write_table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    parser = argparse.ArgumentParser(prog="tallyflow.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder of the stored Parquet tables"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    write_table(QUERIES[args.query](build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
