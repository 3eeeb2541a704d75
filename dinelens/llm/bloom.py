"""Bloom filter that drops most non-matching rows before a join shuffles them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in the materialized ``lookup`` table, plus a few false positives.

    Uses a blocked Bloom filter, broadcast as a table of at most ``MAX_WORDS`` 64-bit words.
    Exceeding its capacity only increases the false positive rate.
    """
    return _probe(rows, lookup, key).where("_maybe").drop("_maybe")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``apply_bloom_filter``) and definite non-matches."""
    probed = _probe(rows, lookup, key)
    return probed.where("_maybe").drop("_maybe"), probed.where("not _maybe").drop(
        "_maybe"
    )


def _probe(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(
        F.shiftright(F.xxhash64(key), 6 * _BITS_PER_KEY), F.lit(num_words)
    )
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * i}) & 63))")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        "_maybe", mask.bitwiseAND(F.col("_bits")).eqNullSafe(mask)
    ).drop("_word", "_bits")
