"""Rules for merging incoming records with a table's existing rows.

The rules for incoming records are idempotent and independent of row order, so a merge can be
rerun safely.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.operators.ratings import RATING_KEYS, keep_latest
from dinelens.operators.skew import join_lookup
from dinelens.sources.tables import COMMIT

_HOSPITAL_WEEK_KEYS = ("hospital_pk", "collection_week")


def first_delivery(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``, keeping the row with the lowest ``line_id``."""
    return _deduplicate_by_key(reviews, ["review_id"], F.min_by, "line_id")


def get_new_reviews(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first occurrence of each incoming review whose id is not in ``existing``."""
    return first_delivery(incoming).join(
        existing.select("review_id").distinct(), "review_id", "anti"
    )


def first_and_latest(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and earliest ``first_date`` for each user-business pair."""
    return keep_latest(ratings, F.expr("min(first_date) as first_date"))


def mark_archived(rows: DataFrame) -> DataFrame:
    """Add a null ``line_id`` to mark rows as coming from the archive."""
    return rows.selectExpr("bigint(null) as line_id", "*")


def get_archived_postal_codes(businesses: DataFrame) -> DataFrame:
    """Return the lowest postal code for each business, marked as archived."""
    return mark_archived(
        businesses.groupBy("business_id").agg(F.expr("min(postal_code) as postal_code"))
    )


def last_postal_code(businesses: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per business. Archived rows have the lowest precedence."""
    return _deduplicate_by_key(businesses, ["business_id"], F.max_by, "line_id")


def get_latest_hospital_corrections(records: DataFrame) -> DataFrame:
    """Return the latest incoming record for each hospital and week."""
    valid_records = records.where("hospital_pk != '' and collection_week != ''")
    return _deduplicate_by_key(valid_records, _HOSPITAL_WEEK_KEYS, F.max_by, "line_id")


def apply_corrections(rows: DataFrame) -> DataFrame:
    """Upsert the latest correction for each hospital and week, replacing all matching archived reports."""
    corrections = get_latest_hospital_corrections(rows.where("line_id is not null"))
    uncorrected = join_lookup(
        rows.where("line_id is null"),
        corrections.select(*_HOSPITAL_WEEK_KEYS),
        _HOSPITAL_WEEK_KEYS,
        "anti",
    )
    return uncorrected.unionByName(corrections)


def sum_hits(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``hits`` per key. This is not idempotent, so label each write to avoid double counting."""
    return counts.groupBy(*keys).agg(F.expr("sum(hits) as hits"))


def last_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the most recently committed row."""
    return _deduplicate_by_key(rows, keys, F.max_by, COMMIT)


def with_merge_action(
    merged: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column (``inserted``, ``updated`` or ``kept``) by comparing with ``existing``."""
    values_expr = (
        f"struct({', '.join(name for name in merged.columns if name not in keys)})"
    )
    joined = merged.join(
        existing.selectExpr(*keys, f"{values_expr} as before"), list(keys), "left"
    )
    return joined.selectExpr(
        *merged.columns,
        f"""case
            when before is null then 'inserted'
            when before = {values_expr} then 'kept'
            else 'updated'
        end as action""",
    )


def classify_rating_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Join the latest incoming ratings to existing ones and label each ``new``, ``newer``, ``repeated`` or ``late``."""
    previous = existing.selectExpr(
        *RATING_KEYS, "stars as stored_stars", "review_date as stored_date"
    )
    return incoming.join(previous, list(RATING_KEYS), "left").selectExpr(
        "*",
        """case
            when stored_date is null then 'new'
            when review_date = stored_date and stars = stored_stars then 'repeated'
            when review_date > stored_date or review_date = stored_date and stars > stored_stars then 'newer'
            else 'late'
        end as status""",
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_col: str,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    # Wrap the ordering column in a struct so nulls sort first instead of being skipped.
    selected_row = agg_func(F.struct(*value_cols), F.struct(order_col)).alias("chosen")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")
