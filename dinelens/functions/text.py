"""Tokenization helpers. A word is a maximal run of Unicode letters, numbers and underscores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"
SEPARATOR = r"[^\p{L}\p{N}_]"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHAR}+"), 0)


def leading_word(text: Column | str) -> Column:
    """Extract the leading word characters, or an empty string if there are none."""
    return F.regexp_extract(text, f"^{WORD_CHAR}*", 0)


def openings(text: Column | str, length: int) -> Column:
    """Extract a substring at every position that is not preceded by a word character.

    Each substring takes ``length`` characters, or as many as remain, and is then extended to the
    end of its word.
    """
    pattern = f"(?s){SEPARATOR}(?=(.{{1,{length}}}+{WORD_CHAR}*+))"
    return F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), 1)
