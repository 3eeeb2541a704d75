"""Streaming jobs for term counts. Each micro-batch writes partial counts that are summed on read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.dates import extract_week_start
from dinelens.operators.corpus import (
    Corpus,
    filter_long_reviews,
    explode_mentions_with_total,
)
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.usage import compute_term_usage
from dinelens.outputs import open_table
from dinelens.sources.storage import materialize
from dinelens.streaming.job import StreamJob, upsert_stateful, write_batches


def track_zip_terms(
    reviews: DataFrame,
    businesses: DataFrame,
    lexicon: Lexicon,
    output_dir: str,
    min_chars: int,
) -> StreamJob:
    """Maintain term usage per zip code. ``businesses`` and ``lexicon`` are static inputs."""
    counts_table = open_table(reviews.sparkSession, output_dir, "live_term_counts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_table.upsert(
            Corpus(batch_df, businesses, min_chars).term_counts(lexicon), label
        )

    review_texts = filter_long_reviews(reviews, min_chars).select("business_id", "text")
    return StreamJob(
        write_batches(review_texts, counts_table, process_batch),
        lambda: compute_term_usage(counts_table.read()),
    )


def track_weekly_terms(
    reviews: DataFrame, lexicon: Lexicon, output_dir: str, min_chars: int
) -> StreamJob:
    """Maintain the fraction of reviews that mention each term, grouped by review week.

    Duplicates are dropped no matter how late they arrive, so the state retains every review ID.
    Terms are matched before the deduplication shuffle, or per micro-batch if the lexicon is too large to broadcast.
    """
    counts_table = open_table(reviews.sparkSession, output_dir, "live_weekly_counts")
    reviews_with_week = filter_long_reviews(reviews, min_chars).select(
        "review_id", "text", extract_week_start("review_date").alias("week_start")
    )
    reviews_with_week = reviews_with_week.where("week_start is not null")
    deduplicated_reviews = (
        lexicon.find(reviews_with_week) if lexicon.is_shipped else reviews_with_week
    ).dropDuplicates(["review_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        term_matches = (
            batch_df if lexicon.is_shipped else lexicon.find(materialize(batch_df))
        )
        grouped_mentions = term_matches.select(
            "week_start", explode_mentions_with_total()
        ).groupBy("week_start", "term")
        upsert_stateful(
            counts_table, grouped_mentions.agg(F.expr("count(*) as hits")), label
        )

    writer = write_batches(deduplicated_reviews, counts_table, process_batch)
    return StreamJob(
        writer,
        lambda: compute_term_usage(counts_table.read(), ["week_start"]),
        stateful=True,
    )
