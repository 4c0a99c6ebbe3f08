"""Apply one corpus operator to the tables of a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from kerbline.llm import queries
from kerbline.llm.runtime import tidy_scope
from kerbline.session import session_builder

QUERIES = (
    queries.quality_scores,
    queries.document_languages,
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.nearest_vectors,
    queries.balanced_shards,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kerbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("input", help="folder of the corpus tables")
        subparser.add_argument("output", help="new Parquet folder")
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    with tidy_scope(spark):
        args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
