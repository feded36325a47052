"""Run one corpus operator on a dataset folder and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm import queries
from quotemill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.language_id,
        queries.minmax_dedup,
        queries.embedding_dedup,
        queries.forest_neighbours,
        queries.secret_scan,
        queries.token_counts,
        queries.raked_mixture,
        queries.packed_pieces,
        queries.hilbert_shards,
    )
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="quotemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the documents, embeddings or pages table",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parse_args()
    with build_session() as session:
        run(session, arguments)
