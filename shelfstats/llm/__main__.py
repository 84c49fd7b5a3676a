"""Run one of the queries on training text, and save its whole report."""

from argparse import ArgumentParser
from collections.abc import Sequence

from shelfstats.llm import queries
from shelfstats.session import build_session

REPORTS = (
    queries.document_languages,
    queries.duplicate_groups,
    queries.packed_pieces,
    queries.document_shards,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.secret_spans,
    queries.license_labels,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.whitened_embeddings,
    queries.importance_draws,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m shelfstats.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in REPORTS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, metavar="FOLDER", help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, metavar="FOLDER", help="new folder for the report"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
