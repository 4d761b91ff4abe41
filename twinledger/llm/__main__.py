"""Entry point for ``python -m twinledger.llm``, with one subcommand per corpus job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from twinledger.llm import queries
from twinledger.session import build_session
from twinledger.sinks.stored_table import overwrite_table

JOBS = (
    queries.document_languages,
    queries.license_labels,
    queries.exact_duplicates,
    queries.simhash_components,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.stored_token_ids,
    queries.packed_pieces,
    queries.archived_pages,
    queries.top_collocations,
    queries.source_mixture,
    queries.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job and write its result under ``<out>/results``."""
    parser = argparse.ArgumentParser(
        prog="twinledger.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="the folder for results, state and written files",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(args.job).parameters
        else {}
    )
    result_df = args.job(build_session(), args.data, **job_kwargs)
    overwrite_table(result_df, f"{args.out}/results/{args.job.__name__}").show(
        truncate=40
    )


if __name__ == "__main__":
    main()
