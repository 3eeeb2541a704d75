"""Hash-bucketed, sorted Parquet tables using Spark's native bucketing.

A bucketed table can be grouped or joined on its key without a shuffle, and a lookup opens only the
files that its keys hash to. Spark stores bucketing metadata in the catalog, so each read and write
temporarily registers the directory as a uniquely named external table.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16

# Spark puts the bucket ID at the end of the file name, before the extensions.
_BUCKET_OF_FILE = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.][^_]*$', 1))"

_LAYOUTS: WeakKeyDictionary[DataFrame, "Buckets"] = WeakKeyDictionary()


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` buckets hashed on ``keys[0]``, with files sorted by all ``keys``.

    The count is a power of two, so a key's bucket ID for a smaller count can be derived by modulo.
    """

    keys: tuple[str, ...]
    count: int

    @classmethod
    def for_size(cls, keys: tuple[str, ...], size: int) -> "Buckets":
        """Choose a bucket count for ``size`` bytes, so that lookup cost stays constant as the table grows."""
        return cls(
            keys,
            min(
                max(1 << (size // BUCKET_BYTES).bit_length(), MIN_BUCKETS), MAX_BUCKETS
            ),
        )

    def write(self, rows: DataFrame, path: str, **options: str) -> None:
        """Write rows to a new directory. Adaptive query execution splits skewed buckets across tasks."""
        rebalanced = rows.hint("rebalance", self.count, self.keys[0])
        writer = rebalanced.write.bucketBy(self.count, self.keys[0]).sortBy(*self.keys)
        with _temp_table_name(rows.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=path, **options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory written with this bucket spec as a bucketed table."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        keys = [f"`{key}`" for key in self.keys]
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"create table {name} ({columns}) using parquet clustered by ({keys[0]}) sorted by ({', '.join(keys)})"
                f" into {self.count} buckets location '{location}'"
            )
            df = spark.table(name)
        _LAYOUTS[df] = self
        return df

    def touched(self, keys: DataFrame) -> set[int]:
        """Return the bucket IDs (at most ``count``) for a single-column DataFrame of the bucket key's type."""
        return {
            bucket
            for (bucket,) in keys.select(F.pmod(F.hash(keys[0]), F.lit(self.count)))
            .distinct()
            .collect()
        }

    def holds(self, bucket_ids: set[int]) -> Column:
        """Return a scan predicate that prunes files outside the given buckets.

        ``bucket_ids`` may come from a spec with a larger bucket count.
        """
        ids_sql = ", ".join(map(str, {bucket % self.count for bucket in bucket_ids}))
        return F.expr(f"{_BUCKET_OF_FILE} in ({ids_sql})" if ids_sql else "false")


def is_bucketed(df: DataFrame, column: str) -> bool:
    """Return whether this DataFrame instance was read as a table bucketed by ``column``."""
    return df in _LAYOUTS and _LAYOUTS[df].keys[0] == column


def prune_buckets(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the buckets that the values in the single-column ``keys`` hash to.

    Return ``df`` unchanged if it is not bucketed by ``column``; see ``is_bucketed``.
    """
    if not is_bucketed(df, column):
        return df
    buckets = _LAYOUTS[df]
    return df.where(
        buckets.holds(
            buckets.touched(keys.select(keys[0].cast(df.schema[column].dataType)))
        )
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are preserved."""
    name = f"dinelens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
