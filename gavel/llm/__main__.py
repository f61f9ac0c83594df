"""Run one corpus query and write its result: ``python -m gavel.llm QUERY CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from gavel.llm import queries
from gavel.session import build_session

QUERIES = (
    queries.quality_rule_verdicts,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.token_file_index,
    queries.deduplicated_lines,
    queries.cross_entropy_scores,
    queries.archived_pages,
    queries.predicted_languages,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="gavel.llm", description="Prepare text for training."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subcommands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument("corpus", help="folder with the corpus's Parquet tables")
        command.add_argument("output", help="new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
