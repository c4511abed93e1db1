"""Apply a corpus operator to its table in a data folder, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from newstide.llm import queries
from newstide.session import build_session
from newstide.text import format_table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if "sf_dir" in inspect.signature(query).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, writing its artifacts to ``files`` and its rows to ``result`` under the output directory."""
    query_help = format_table(
        ["query", "result"], [(name, query.__doc__) for name, query in QUERIES.items()]
    )
    parser = argparse.ArgumentParser(
        prog="newstide.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("--input", required=True, help="data folder to read")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    query = QUERIES[args.name]
    extra_args = (
        [f"{args.output}/files"]
        if "output_dir" in inspect.signature(query).parameters
        else []
    )
    query(
        build_session(f"newstide {args.name}"), args.input, *extra_args
    ).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
