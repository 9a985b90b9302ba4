"""Run a corpus query on the tables in a folder."""

import argparse
import inspect
from collections.abc import Sequence

from tourcube.llm import queries
from tourcube.session import session_builder

QUERIES = (
    queries.quality_verdicts,
    queries.duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.document_licences,
    queries.language_model_scores,
    queries.token_counts,
    queries.piece_digests,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tourcube.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--source", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        for name, param in list(inspect.signature(query).parameters.items())[2:]:
            arg_type = str if param.default is None else type(param.default)
            subparser.add_argument(f"--{name}", type=arg_type, default=param.default)

    options = vars(parser.parse_args(argv))
    query, source, output = map(options.pop, ("query", "source", "output"))
    query(session_builder().getOrCreate(), source, **options).write.parquet(output)


if __name__ == "__main__":
    main()
