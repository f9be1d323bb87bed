"""Run one corpus operator on a directory of exported tables: `python -m trunkline.llm --help`."""

import argparse
from collections.abc import Sequence

from trunkline.jobs import summary
from trunkline.llm import queries
from trunkline.session import build_session

REPORTS = (
    queries.archived_pages,
    queries.predicted_languages,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.boilerplate_lines,
    queries.benchmark_leaks,
    queries.personal_data_report,
    queries.related_documents,
    queries.training_mixture,
    queries.shard_layout,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line, then write or show the result."""
    parser = argparse.ArgumentParser(
        prog="trunkline.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=summary(report).replace("%", "%%")
        )
        subparser.add_argument("exports", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; default: show the first rows",
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    result = args.report(build_session("corpus-report"), args.exports)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
