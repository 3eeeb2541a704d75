"""Open output tables with their configured merge rules, bucket keys and delete conditions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import merges
from dinelens.operators.ratings import RATING_KEYS, keep_latest
from dinelens.sources.tables import Merge, Table

# Tables that are not listed here are either overwritten or appended to.
MERGE_RULES: dict[str, Merge] = {
    "latest_ratings": keep_latest,
    "business_zips": merges.last_postal_code,
    "corrected_reports": merges.apply_corrections,
    "zip_term_counts": partial(merges.sum_hits, keys=["zip_code", "term"]),
    "delivered_files": DataFrame.distinct,
    "refreshed_predictions": partial(merges.last_write, keys=RATING_KEYS),
    "live_reviews": merges.first_delivery,
    "live_ratings": keep_latest,
    "live_raters": merges.first_and_latest,
    "live_business_support": partial(merges.last_write, keys=["business_id"]),
    "live_hospital_usage": partial(merges.last_write, keys=["hospital_pk"]),
    "live_term_counts": partial(merges.sum_hits, keys=["zip_code", "term"]),
    "live_weekly_counts": partial(merges.sum_hits, keys=["week_start", "term"]),
}

# Tables that support deletes, each with the predicate that identifies a tombstone row.
DELETE_CONDITIONS = {"refreshed_predictions": "prediction is null"}

# Each of these tables is bucketed by the first of its keys.
BUCKET_KEYS: dict[str, tuple[str, ...]] = {
    "rating_matrix": RATING_KEYS,
    "latest_ratings": RATING_KEYS,
    "live_ratings": RATING_KEYS,
    "live_raters": RATING_KEYS,
    "live_business_support": ("business_id",),
    "live_matrix": RATING_KEYS,
    # Predictions look up a user's neighbors directly, but find businesses by reverse lookup on a rated neighbor.
    "live_user_neighbors": ("user_id",),
    "live_business_neighbors": ("neighbor_id",),
}


def open_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Open a table in the output directory for reading or writing."""
    merge_rule = MERGE_RULES.get(name.partition("/")[0])
    return Table(
        spark,
        f"{output_dir}/{name}",
        merge_rule,
        BUCKET_KEYS.get(name, ()),
        DELETE_CONDITIONS.get(name),
    )
