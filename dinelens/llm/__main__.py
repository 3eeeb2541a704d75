"""Command-line entry point: ``python -m dinelens.llm JOB --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from dinelens.llm import queries
from dinelens.session import build_session
from dinelens.sources.storage import write_new

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_pages,
        queries.url_verdicts,
        queries.document_languages,
        queries.line_quality,
        queries.toxicity_scores,
        queries.quality_sample,
        queries.duplicate_classes,
        queries.passage_sources,
        queries.piece_round_trips,
        queries.infilled_documents,
        queries.packed_pieces,
        queries.embedding_neighbors,
        queries.hard_negatives,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and show its first rows."""
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="dinelens.llm",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet for each input"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result; it must not exist yet"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)
    write_new(JOBS[args.job](build_session(args.master), args.data), args.output).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
