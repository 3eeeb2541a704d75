"""URL allowlists and blocklists, matched by an equi-join on hashed host and path expressions.

A rule consists of a host and a path prefix, and matches that host and its subdomains. Each URL is
expanded into the candidate expressions (host suffix plus path prefix) that a rule could match. The
join key is the first four bytes of each expression's SHA-256, and matches are then verified
against the full digest. The work per URL does not depend on the number of rules.

URLs that differ only beyond the rules' maximum host depth and path length have the same
expressions. They share a match key (``stem``), which is expanded and evaluated only once.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.columns import unique_column_name, text_or_empty, unpack
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize, release

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class _RuleSizes(NamedTuple):
    """Distinct host depths and path lengths of the rules. List sizes are bounded by the longest rule's length.

    ``depths`` holds host label counts. ``slash_cuts`` holds the lengths of paths with a trailing
    slash, and ``other_cuts`` the lengths of all other paths.
    """

    depths: list[int]
    slash_cuts: list[int]
    other_cuts: list[int]


def apply_url_rules(
    rows: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (host and path, or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``, and may be of any size. The longest matching
    rule takes precedence; ties go to the longer host, then to ``block``. Unmatched URLs get the
    ``default`` verdict. A null or empty rule path matches every path, and a missing leading slash is
    added. Rules are deduplicated, and those without a host or a valid verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs may
    have any length. Each input row produces one output row, including duplicates. Existing columns
    with the four names above are overwritten and all others are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    hashed_rules_df = materialize(_hash_rules(rules, prefix_bytes))
    rule_sizes = _collect_rule_sizes(hashed_rules_df)
    parts_col, key_col, match_col = (
        unique_column_name(rows, name) for name in ("place", "stem", "winner")
    )
    parsed_df = rows.withColumn(parts_col, split_url(text_or_empty(url))).withColumn(
        key_col, _url_match_key(F.col(parts_col), rule_sizes)
    )

    expressions_df = _expand(
        parsed_df.select(F.col(key_col).alias("stem")).distinct(), rule_sizes
    )
    candidates_df = expressions_df.select(
        "stem", *_digests(F.col("expression"), prefix_bytes, "url_digest")
    )
    matches_df = join_lookup(candidates_df, hashed_rules_df, ["prefix"]).where(
        "url_digest = rule_digest"
    )
    precedence = F.struct(
        F.length("rule"),
        F.length("host"),
        F.col("verdict") == "block",
        "rule",
        "verdict",
    )
    best_matches_df = materialize(
        matches_df.groupBy("stem").agg(F.max(precedence)).toDF(key_col, match_col)
    )
    release(hashed_rules_df)

    joined_df = unpack(
        join_lookup(parsed_df, best_matches_df, [key_col], "left").drop(key_col),
        parts_col,
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return joined_df.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` and ``path``."""
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_df = rules.where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    host = _ascii_lower(F.col("host"))
    path = F.regexp_replace(text_or_empty("path"), "^(?=[^/])", "/")
    cleaned_df = valid_df.select(
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    return cleaned_df.distinct().select(
        "*", *_digests(F.col("rule"), prefix_bytes, "rule_digest")
    )


def _collect_rule_sizes(rules: DataFrame) -> _RuleSizes:
    has_trailing_slash = F.col("path").endswith("/")
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(has_trailing_slash, F.length("path"))),
        F.collect_set(F.when(~has_trailing_slash, F.length("path"))),
    ).first()
    return _RuleSizes(*map(sorted, sizes))


def _url_match_key(url_parts: Column, shapes: _RuleSizes) -> Column:
    """Truncate ``host`` and ``path`` to the maximum host depth and path length of any rule."""
    host = _host_suffix(url_parts["host"], F.lit(max(shapes.depths, default=0)))
    path = F.left(
        url_parts["path"], F.lit(max(shapes.slash_cuts + shapes.other_cuts, default=0))
    )
    return F.struct(host.alias("host"), path.alias("path"))


def _expand(stems: DataFrame, shapes: _RuleSizes) -> DataFrame:
    """Explode each match key into candidate expressions at the rules' sizes, since no others can match.

    Paths are truncated after a slash, and elsewhere only at the lengths of rules that end mid-segment.
    """
    depths, slash_lengths, other_lengths = (
        F.lit(sizes).cast("array<int>") for sizes in shapes
    )
    host = F.col("stem.host")
    path = F.col("stem.path")
    lengths = F.concat(
        F.filter(slash_lengths, lambda length: F.substring(path, length, 1) == "/"),
        other_lengths,
    )
    suffixes = F.array_distinct(
        F.transform(depths, lambda labels: _host_suffix(host, labels))
    )
    prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left(path, length))
    )
    suffixes_df = stems.select("stem", F.explode(suffixes).alias("suffix"))
    candidates_df = suffixes_df.select(
        "stem", "suffix", F.explode(prefixes).alias("start")
    )
    return candidates_df.select("stem", F.concat("suffix", "start").alias("expression"))


def _host_suffix(host: Column, labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -labels)


def _digests(expression: Column, prefix_bytes: int, name: str) -> list[Column]:
    digest = F.unhex(F.sha2(expression, 256))
    return [F.substring(digest, 1, prefix_bytes).alias("prefix"), digest.alias(name)]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
