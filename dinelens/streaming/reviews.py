"""Streaming jobs for reviews and ratings. They use no watermark because late data must not be dropped."""

from pyspark.sql import DataFrame

from dinelens.operators.merges import first_and_latest, first_delivery
from dinelens.operators.predictions import predict_pairs
from dinelens.operators.ratings import (
    BUSINESSES,
    RATING_KEYS,
    get_complete_ratings,
    keep_latest,
)
from dinelens.operators.recommender import Recommender
from dinelens.operators.skew import filter_by_ids
from dinelens.operators.support import STATE_COLUMNS, update_support
from dinelens.outputs import open_table
from dinelens.sources.buckets import is_bucketed
from dinelens.sources.deliveries import (
    select_accepted,
    parse_review_lines,
    select_rejected,
)
from dinelens.sources.files import with_line_ids
from dinelens.sources.storage import materialize, share
from dinelens.streaming.job import StreamJob, write_batches


def ingest_reviews(lines: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate incoming reviews, keeping the first occurrence, and quarantine malformed lines."""
    reviews_table = open_table(lines.sparkSession, output_dir, "live_reviews")
    quarantine_table = open_table(lines.sparkSession, output_dir, "live_rejected_lines")
    file_registry = open_table(
        lines.sparkSession, output_dir, "delivered_files/live_reviews"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_lines = parse_review_lines(with_line_ids(batch_df, file_registry))
        reviews_table.upsert(first_delivery(select_accepted(parsed_lines)), label)
        quarantine_table.upsert(select_rejected(parsed_lines), label)

    return StreamJob(
        write_batches(lines, reviews_table, process_batch), reviews_table.read
    )


def track_latest_ratings(reviews: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest rating for each user-business pair. The output table is the only state."""
    ratings_table = open_table(reviews.sparkSession, output_dir, "live_ratings")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ratings_table.upsert(keep_latest(batch_df), label)

    return StreamJob(
        write_batches(get_complete_ratings(reviews), ratings_table, process_batch),
        ratings_table.read,
    )


def track_business_support(
    reviews: DataFrame, output_dir: str, min_raters: int
) -> StreamJob:
    """Maintain each business's rater count, mean rating, and the date it reached ``min_raters``.

    Each micro-batch uses bucket pruning to look up only its own user-business pairs and businesses.
    ``min_raters`` must not change between runs.
    """
    raters_table = open_table(reviews.sparkSession, output_dir, "live_raters")
    support_table = open_table(
        reviews.sparkSession, output_dir, "live_business_support"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_ratings = materialize(first_and_latest(batch_df))
        # Write the aggregates first so that a retried batch never treats its own raters as existing ones.
        if label not in support_table.labels():
            existing_ratings = (
                share(raters_table.lookup(new_ratings.select(*RATING_KEYS)))
                if raters_table.folders()
                else None
            )
            existing_support = (
                share(
                    support_table.lookup(new_ratings.select("business_id").distinct())
                )
                if support_table.folders()
                else None
            )
            support_table.upsert(
                update_support(
                    new_ratings, existing_ratings, existing_support, min_raters
                ),
                label,
            )
        raters_table.upsert(new_ratings, label)

    ratings = get_complete_ratings(reviews).selectExpr("*", "review_date as first_date")
    return StreamJob(
        write_batches(ratings, support_table, process_batch),
        lambda: support_table.read().drop(*STATE_COLUMNS),
    )


def score_reviews(
    lines: DataFrame, recommender: Recommender, output_dir: str
) -> StreamJob:
    """Add an item-based prediction from a static model to each incoming rating.

    The model is bucketed, so each micro-batch reads only the buckets for its users and businesses.
    """
    neighbors = materialize(
        recommender.business_neighbors().select("id", "other_id", "similarity"),
        bucket_by=("id",),
    )
    scores_table = open_table(lines.sparkSession, output_dir, "live_scores")
    file_registry = open_table(
        lines.sparkSession, output_dir, "delivered_files/live_scores"
    )
    matrix, min_support = recommender.matrix, recommender.settings.min_support
    if not is_bucketed(matrix, "user_id"):
        matrix = materialize(matrix, bucket_by=RATING_KEYS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_reviews = select_accepted(
            parse_review_lines(with_line_ids(batch_df, file_registry))
        )
        ratings = materialize(valid_reviews.select("line_id", *RATING_KEYS, "stars"))
        user_ratings = share(
            filter_by_ids(matrix, ratings.select("user_id"), "user_id")
        )
        business_neighbors = share(
            filter_by_ids(neighbors, ratings.select("business_id"), "id")
        )
        scores_table.upsert(
            predict_pairs(
                ratings, business_neighbors, user_ratings, BUSINESSES, min_support
            ),
            label,
        )

    return StreamJob(
        write_batches(lines, scores_table, process_batch), scores_table.read
    )
