"""Apply one corpus operator to the tables in a directory and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from ordertally.llm.reports import REPORTS
from ordertally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ordertally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder that holds the corpus's tables"
        )
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    arguments.report(build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
