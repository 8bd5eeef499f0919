"""Command-line interface for the corpus reports: ``python -m deskcast.llm <report> ...``."""

import argparse
import inspect
from collections.abc import Sequence

from deskcast.llm import queries
from deskcast.session import create_session_builder

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report over a corpus folder and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="deskcast.llm",
        description=main.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
        ),
    )
    parser.add_argument("name", choices=REPORTS, metavar="name")
    parser.add_argument(
        "--folder", required=True, help="a folder of Parquet corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = create_session_builder(f"deskcast {args.name}").getOrCreate()
    REPORTS[args.name](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
