"""Match dictionary words and phrases in text. A trailing ``*`` marks a prefix term."""

from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.literals import array_literal
from dinelens.functions.matching import build_trie, find_terms
from dinelens.functions.text import leading_word, openings
from dinelens.operators.ranking import with_global_row_number
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize_with_metrics

SHARD_TERMS = 200_000
SHARD_BYTES = 4 << 20

# At these limits the shards take up to about 300 MB in each Python worker.
MAX_SHIPPED_TERMS = 4_000_000
MAX_SHIPPED_BYTES = 32 << 20


def prepare_lexicon(lines: DataFrame) -> DataFrame:
    """Return one row per distinct term with its lowercase ``stem``, ``is_prefix`` and ``first_line_id``."""
    return (
        lines.where("term not in ('', '*')")
        .groupBy("term")
        .agg(F.expr("min(line_id) as first_line_id"))
        .selectExpr(
            "term",
            "lower(left(term, length(term) - int(endswith(term, '*')))) as stem",
            "endswith(term, '*') as is_prefix",
            "first_line_id",
        )
    )


class Lexicon:
    """Text matcher for the terms in a dictionary file.

    A term matches when its stem is not preceded by a letter, number or underscore and, unless it
    is a prefix term, is not followed by one. Matching is case-insensitive, except that
    ``mixed_case`` makes non-prefix terms case-sensitive.

    A lexicon within the size limits is compiled into trie shards and broadcast once, which avoids
    shuffling the text. A larger lexicon remains a DataFrame and is matched with a join.
    """

    def __init__(self, lines: DataFrame, mixed_case: bool = False) -> None:
        self._mixed_case = mixed_case
        terms = prepare_lexicon(lines)
        collect_limit = min(SHARD_TERMS, MAX_SHIPPED_TERMS)
        self._shipped = terms.orderBy("term").limit(collect_limit + 1).toArrow()
        self._numbered = None
        if (
            len(self._shipped) <= collect_limit
            and self._shipped["term"].nbytes <= SHARD_BYTES
        ):
            self.terms, self.size = lines.sparkSession.createDataFrame(
                self._shipped
            ), len(self._shipped)
            return
        total_bytes = "sum(greatest(octet_length(term), octet_length(stem)))"
        self._numbered, self.size, total_bytes = materialize_with_metrics(
            with_global_row_number(terms, ["term"]), "count(*)", total_bytes
        )
        self.terms = self._numbered.drop("position")
        can_broadcast = (
            self.size <= MAX_SHIPPED_TERMS and total_bytes <= MAX_SHIPPED_BYTES
        )
        self._shipped = self.terms.toArrow() if can_broadcast else None

    @property
    def is_shipped(self) -> bool:
        """Whether ``find`` uses broadcast tries instead of a join."""
        return self._shipped is not None

    def find(self, rows: DataFrame, with_words: bool = False) -> DataFrame:
        """Replace the ``text`` column with ``matches``, an array of matched terms including duplicates.

        If ``with_words`` is set, each match is a ``(term, word)`` struct that includes the full matched word.
        """
        if self._shipped is None:
            return self._find_by_join(rows, with_words)
        match_arrays = [
            find_terms(text, shards, with_words)
            for (text, _, _), shards in zip(self._passes(), self._shards)
        ]
        return rows.withColumn("matches", F.concat(*match_arrays)).drop("text")

    def for_each_term(self, rows: DataFrame, name: str = "term") -> DataFrame:
        """Repeat every row once per term, so results can include terms with no matches."""
        if self._numbered is None:
            terms = array_literal(self._shipped["term"].to_pylist(), "string")
            return rows.withColumn(name, F.explode(terms))
        exploded = rows.selectExpr("*", f"explode(sequence(1L, {self.size}L)) as _slot")
        terms = self._numbered.selectExpr("position as _slot", f"term as {name}")
        return exploded.join(terms, "_slot").drop("_slot")

    @cached_property
    def _shards(self) -> list[list[Broadcast]]:
        """Broadcast tries for each pass. Patterns are sharded in sorted order so few shards share a first byte."""

        def broadcast_tries(
            pattern_col: str, prefix_flags: list[bool]
        ) -> list[Broadcast]:
            sorted_terms = self._shipped.filter(
                pc.is_in(self._shipped["is_prefix"], pa.array(prefix_flags))
            ).sort_by(pattern_col)
            columns = [
                sorted_terms[name].combine_chunks()
                for name in ("term", pattern_col, "is_prefix")
            ]
            offsets = range(0, max(len(sorted_terms), 1), SHARD_TERMS)
            tries = (
                build_trie(*(column.slice(offset, SHARD_TERMS) for column in columns))
                for offset in offsets
            )
            return [
                self.terms.sparkSession.sparkContext.broadcast(tuple(trie))
                for trie in tries
            ]

        return [
            broadcast_tries(pattern_col, prefix_flags)
            for _, pattern_col, prefix_flags in self._passes()
        ]

    def _passes(self) -> list[tuple[Column, str, list[bool]]]:
        """Return the text expression, pattern column name and ``is_prefix`` values for each matching pass."""
        if self._mixed_case:
            return [(F.lower("text"), "stem", [True]), (F.col("text"), "term", [False])]
        return [(F.lower("text"), "stem", [True, False])]

    def _find_by_join(self, rows: DataFrame, with_words: bool) -> DataFrame:
        """Join terms to substrings of every pattern length, taken at each word start of each distinct text."""
        hashed_rows = rows.withColumn("_text", F.sha2("text", 256))
        distinct_texts = hashed_rows.select("_text", "text").distinct()
        pass_matches = []
        for text, pattern_col, prefix_flags in self._passes():
            patterns = self.terms.where(
                F.col("is_prefix").isin(prefix_flags)
            ).selectExpr("term", "is_prefix", f"{pattern_col} as needle")
            lengths = patterns.agg(F.collect_set(F.length("needle"))).first()[0] or [1]
            substrings = (
                distinct_texts.select(
                    "_text", F.explode(openings(text, max(lengths))).alias("opening")
                )
                .withColumn("cut", F.explode(array_literal(lengths, "int")))
                .where("cut <= length(opening)")
                .selectExpr(
                    "_text",
                    "left(opening, cut) as needle",
                    "substr(opening, cut + 1) as rest",
                )
            )
            pass_matches.append(join_lookup(substrings, patterns, ["needle"]))
        match_expr = (
            "struct(term, concat(needle, rest) as word)" if with_words else "term"
        )
        matches = (
            reduce(DataFrame.unionByName, pass_matches)
            .withColumn("rest", leading_word("rest"))
            .where("is_prefix or rest = ''")
            .groupBy("_text")
            .agg(F.expr(f"collect_list({match_expr}) as matches"))
        )
        joined = join_lookup(hashed_rows.drop("text"), matches, ["_text"], "left").drop(
            "_text"
        )
        return joined.withColumn("matches", F.expr("nvl(matches, array())"))
