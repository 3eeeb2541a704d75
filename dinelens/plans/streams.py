"""Streaming jobs that process all available input and return the resulting table.

When rerun with the same output directory, each job resumes from its checkpoint and processes the
files added to its input directory since the last run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators.ratings import RATING_KEYS
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.inputs import stream_input
from dinelens.sources.schemas import HOSPITAL_POSITIONS
from dinelens.sources.storage import file_version, input_bytes
from dinelens.streaming import hospitals, reviews, terms
from dinelens.streaming.job import StreamJob, run_available_now, replay_as_stream

_RATING = (*RATING_KEYS, "stars", "review_date")
_LINE = ("line_id", "file_name", "raw_line")


def stream_review_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest incoming review lines into a deduplicated reviews table."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(run, "review_lines", _LINE, reviews.ingest_reviews)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest rating for each user and business pair."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(run, "reviews", _RATING, reviews.track_latest_ratings)


def stream_business_support(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each business's rater count, mean stars and the date it reached ``min_raters``."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(
        run,
        "reviews",
        _RATING,
        reviews.track_business_support,
        min_raters=settings.min_raters,
    )


def stream_score_new_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the item-based prediction to each incoming rating."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(
        run, "review_lines", _LINE, reviews.score_reviews, recommender=run.recommender
    )


def stream_zip_term_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update term usage per zip code."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(
        run,
        "reviews",
        ("business_id", "text"),
        terms.track_zip_terms,
        businesses=run.read("businesses"),
        lexicon=run.lexicon,
        min_chars=settings.min_chars,
    )


def stream_weekly_term_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each term's share of reviews by event-time week, handling late and duplicate reviews."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(
        run,
        "reviews",
        ("review_id", "review_date", "text"),
        terms.track_weekly_terms,
        lexicon=run.lexicon,
        min_chars=settings.min_chars,
    )


def stream_zip_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update mean bed usage per zip code."""
    run = Run(spark, data_dir, settings)
    return _run_streaming_job(
        run,
        "hospital_reports",
        tuple(HOSPITAL_POSITIONS),
        hospitals.track_zip_bed_usage,
        min_beds=settings.min_beds,
    )


def _run_streaming_job(
    run: Run,
    name: str,
    columns: tuple[str, ...],
    job: Callable[..., StreamJob],
    **job_kwargs,
) -> DataFrame:
    """Run a streaming job directly on an input directory.

    A single-file input is first projected to ``columns`` and staged as multiple batches.
    """
    spark = run.spark
    path = run.path(name)
    settings = run.settings
    if version := "empty" if path is None else file_version(spark, path):
        staging = run.table(f"staged_{job.__name__}")
        stream = replay_as_stream(
            run.read(name).select(*columns), staging, version, settings.replay_batches
        )
    else:
        bytes_per_batch = (
            input_bytes(spark.read.load(path, "binaryFile")) // settings.replay_batches
            + 1
        )
        stream = stream_input(
            spark, name, path, min(bytes_per_batch, settings.batch_bytes)
        )
    return run_available_now(
        spark, job(stream, output_dir=run.output_dir, **job_kwargs)
    )
