"""Run one ready-made corpus query over a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from medlattice.llm import queries
from medlattice.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m medlattice.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.set_defaults(query=query)
            subparser.add_argument("--data", required=True, metavar="PATH")
            subparser.add_argument(
                "--output", required=True, metavar="PATH", help="a new Parquet folder"
            )
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
