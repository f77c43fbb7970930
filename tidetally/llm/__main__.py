"""Run a corpus query on a data directory. List queries with `python -m tidetally.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tidetally.llm import queries
from tidetally.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.personal_data,
    queries.similar_vectors,
    queries.token_digests,
    queries.url_verdicts,
    queries.page_texts,
    queries.license_notices,
    queries.duplicate_classes,
    queries.benchmark_leaks,
    queries.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet.

    Invalid arguments exit with a usage message before Spark starts.
    """
    parser = argparse.ArgumentParser(
        prog="tidetally.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"tidetally {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
