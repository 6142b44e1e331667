"""Run a corpus report and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from milemarker.llm import queries
from milemarker.session import create_session

# Maps each report to the CLI option for its persistent storage path, or None if it has none.
REPORTS = {
    queries.token_counts: None,
    queries.language_model_scores: None,
    queries.piece_ids: None,
    queries.simhash_groups: None,
    queries.quality_scores: None,
    queries.benchmark_contamination: None,
    queries.archived_pages: "--archives",
    queries.embedding_duplicates: None,
    queries.conversation_trees: None,
    queries.secret_findings: "--ledger",
    queries.repaired_conversations: None,
    queries.hard_negatives: None,
    queries.personal_data: None,
    queries.without_personal_data: None,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="milemarker.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report, path_option in REPORTS.items():
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("``", "")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--tables", dest="folder", required=True, help="folder of the corpus"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if path_option:
            subparser.add_argument(
                path_option, help="by default a new folder in spark.checkpoint.dir"
            )
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output = options.pop("output")
    report(create_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
