"""Runs one of the ready-made corpus queries and saves its result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tripflow.llm import queries
from tripflow.plans.catalog import discover_queries
from tripflow.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument("save_to", help="a new folder for the result")
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", help="a new folder for the files that it writes"
            )

    args = vars(parser.parse_args(argv))
    name = args.pop("name")
    save_to = args.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    getattr(queries, name)(start_session(f"tripflow {name}"), **args).write.parquet(
        save_to
    )


if __name__ == "__main__":
    main()
