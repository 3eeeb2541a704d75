"""Dictionary encoding of a large matrix's ids as small integers, for jobs that shuffle each id many times.

Random string ids do not compress and account for most of the bytes in an edge, vote or co-rating.
The encoding preserves sort order, so ties are broken the same way as with the original ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.ranking import with_global_row_number
from dinelens.operators.ratings import BUSINESSES, USERS, Axis
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import (
    is_broadcastable,
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Broadcast threshold multiplier for code tables. Each id matches tens of rows, so a larger broadcast pays off.
_BROADCAST_FACTOR = 4


class IdEncoding:
    """Integer codes for every user and business in a materialized ratings table with non-null ids.

    If the ratings are small enough to broadcast, encoding and decoding are no-ops.

    Both directions translate ``user_id`` and ``business_id`` when present, plus any additional
    columns passed as ``column=axis`` keyword arguments.
    """

    def __init__(self, ratings: DataFrame) -> None:
        axes = () if is_broadcastable(ratings) else (USERS, BUSINESSES)
        self._tables = {
            axis: _assign_codes(ratings.select(F.col(axis.id).alias("_id")))
            for axis in axes
        }

    def encode(self, df: DataFrame, **columns: Axis) -> DataFrame:
        """Encode the ids of a materialized DataFrame and materialize the result. Rows with unknown ids are dropped."""
        return (
            materialize(self._translate(df, columns, "_id", "_code", "inner"))
            if self._tables
            else df
        )

    def decode(self, df: DataFrame, **columns: Axis) -> DataFrame:
        """Replace codes with the original ids."""
        return self._translate(df, columns, "_code", "_id", "left")

    def _translate(
        self,
        df: DataFrame,
        columns: dict[str, Axis],
        source_col: str,
        target_col: str,
        how: str,
    ) -> DataFrame:
        names = df.columns
        axes = {USERS.id: USERS, BUSINESSES.id: BUSINESSES} | columns
        # Join the leading column last so that rows sharing its value stay colocated even if the joins shuffle.
        for name in reversed(names):
            if (lookup := self._tables.get(axes.get(name))) is None:
                continue
            keyed = df.withColumnRenamed(name, source_col)
            if is_broadcastable(lookup, _BROADCAST_FACTOR):
                joined = keyed.join(F.broadcast(lookup), source_col, how)
            else:
                joined = join_lookup(keyed, lookup, [source_col], how)
            df = joined.withColumnRenamed(target_col, name).select(*names)
        return df


def _assign_codes(ids: DataFrame) -> DataFrame:
    """Assign each distinct ``_id`` a ``_code`` equal to its position in sort order."""

    def build_lookup() -> DataFrame:
        distinct_ids, num_ids = materialize_with_metrics(ids.distinct(), "count(*)")
        code_type = "int" if num_ids < 2**31 else "bigint"
        return with_global_row_number(distinct_ids, ["_id"], num_ids).selectExpr(
            "_id", f"{code_type}(position) as _code"
        )

    return materialize_with_cleanup(build_lookup)
