"""CLI: ``python -m clubstats.llm JOB --data-dir ... --out ...``."""

import argparse
import inspect
from collections.abc import Sequence

from clubstats.llm import jobs
from clubstats.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.near_duplicate_groups,
    jobs.deduplicated_passages,
    jobs.document_fingerprints,
    jobs.pseudonymised_documents,
    jobs.source_mix,
    jobs.token_trees,
    jobs.token_digests,
    jobs.chat_records,
    jobs.conversation_prefixes,
    jobs.benchmark_matches,
    jobs.secret_report,
    jobs.redacted_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clubstats.llm",
        description="Prepare a training corpus on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out",
            help="a new folder for the result as Parquet (default: print some rows)",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result_df = args.job(build_session(f"clubstats {args.job.__name__}"), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
