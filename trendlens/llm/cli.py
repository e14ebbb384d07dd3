"""Apply a corpus operator to the documents of a data folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendlens.catalog import queries_of
from trendlens.llm import queries
from trendlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="trendlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in queries_of(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="a folder with documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.output)
