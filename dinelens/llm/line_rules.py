"""Line-level cleaning: remove non-prose lines, then reject documents that lost too much text.

All logic uses built-in row-level expressions, so the job is a single scan without a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.columns import let, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = tuple("#*$%&|<>")
MENU_SEPARATORS = ("|", " > ", " » ", " · ", " • ")
SENTENCE_END_PATTERN = r"""[.!?…:;。！？؟।]["'”’»)\]]*[\x20\x09-\x0D]*$"""

# Lower-case lines that consist only of a link or button label.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Lower-case phrases found in legal notices, browser warnings and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

REMOVAL_REASONS = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Rules and thresholds for removing lines and rejecting documents.

    A line's removal reason is the first rule that it fails:

    - ``boilerplate``: it has at most ``max_notice_chars`` and contains one of ``boilerplate_phrases``.
    - ``navigation``: it is one of ``navigation_lines``, or has two or more menu separators with
      at most ``max_menu_item_chars`` per item.
    - ``punctuation``: more than ``max_symbol_percent`` of its characters are symbols, or it lacks
      terminal punctuation. A trailing fragment of up to ``max_loose_end_percent`` of the line is allowed.

    A document is rejected if it loses more than ``max_lost_percent`` of its lines' characters, has
    fewer than ``min_words``, or has more than ``max_repeat_percent`` of its words in repeated trigrams.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    max_notice_chars: int = 200
    max_menu_item_chars: int = 30
    max_symbol_percent: int = 10
    max_loose_end_percent: int = 50
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and pass/fail flags.

    - ``clean_text``: the text without its failed lines; blank lines are preserved.
    - ``boilerplate_lines``, ``navigation_lines``, ``punctuation_lines``: lines removed per rule.
    - ``lost_share``: the fraction of all lines' characters that was removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words inside a trigram that occurs more than once), all
      computed on the original text.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: the document passes the base checks and did not lose too much text.

    Null text is treated as empty: all metrics are 0 and it is rejected. Each row is evaluated in full
    and independently, so duplicate rows are preserved and empty input gives empty output. A metric
    exactly at its threshold passes. Columns with these names are replaced and all others pass through.
    """
    raw_text = text_or_empty(text_col)
    metrics_df = with_struct_fields(
        docs,
        let(
            raw_text,
            lambda text: let(
                _words(text), lambda words: _compute_text_metrics(text, words)
            ),
        ),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    labeled_lines = F.transform(
        F.split(raw_text, "\n"),
        lambda line: F.struct(line.alias("line"), _first_failed_rule(line, rules)),
    )
    cleaned_df = with_struct_fields(
        metrics_df, let(labeled_lines, lambda lines: _summarize_cleaning(lines, rules))
    )
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": F.col("kept") & ~base_failed}
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""
    n_chars = F.length(line).cast("long")
    is_short = n_chars <= rules.max_notice_chars
    is_boilerplate = is_short & F.lower(line).rlike(
        _build_alternation_pattern(rules.boilerplate_phrases)
    )
    is_nav_link = is_short & F.lower(line).rlike(
        rf"^[^\pL\pN]*(?:{_build_alternation_pattern(rules.navigation_lines)})[^\pL\pN]*$"
    )
    n_separators = _count_occurrences(line, MENU_SEPARATORS)
    is_menu = (n_separators >= 2) & (
        n_chars <= (n_separators + 1) * rules.max_menu_item_chars
    )
    has_excess_symbols = (
        100 * _count_occurrences(line, SYMBOLS) > rules.max_symbol_percent * n_chars
    )
    trailing_chars = F.length(F.element_at(F.split(line, r"[.!?]\x20"), -1)).cast(
        "long"
    )
    last_word = F.substring_index(F.rtrim(line), " ", -1)
    is_unterminated = ~last_word.rlike(SENTENCE_END_PATTERN) & (
        100 * trailing_chars > rules.max_loose_end_percent * n_chars
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_boilerplate, "boilerplate")
        .when(is_nav_link | is_menu, "navigation")
        .when(has_excess_symbols | is_unterminated, "punctuation")
        .alias("fault")
    )


def _summarize_cleaning(labeled_lines: Column, rules: LineRules) -> Column:
    valid_lines = F.filter(labeled_lines, lambda line: line["fault"].isNull())
    total_chars = _total_chars(labeled_lines["line"])
    removed_chars = _total_chars(
        F.filter(labeled_lines, lambda line: line["fault"].isNotNull())["line"]
    )
    removed_counts = [
        F.size(labeled_lines) - F.size(F.array_remove(labeled_lines["fault"], reason))
        for reason in REMOVAL_REASONS
    ]
    return F.struct(
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
        *(
            count.cast("long").alias(f"{reason}_lines")
            for reason, count in zip(REMOVAL_REASONS, removed_counts)
        ),
        (removed_chars / F.greatest(total_chars, F.lit(1))).alias("lost_share"),
        (100 * removed_chars <= rules.max_lost_percent * total_chars).alias("kept"),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _compute_text_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": _total_chars(words),
        "n_symbols": _count_occurrences(text, SYMBOLS),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Requires at least four words.

    Sorting makes equal trigrams adjacent. Numbers sort much faster than strings, so the trigrams are
    first sorted by hash, and only those with a duplicate hash are compared as strings.
    """
    starts = F.sequence(F.lit(0), F.size(words) - 3)

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    candidate_starts = _values_with_duplicate_keys(
        packed_keys,
        lambda key: F.shiftright(key, 32),
        lambda key: key.bitwiseAND(0xFFFFFFFF),
    )
    trigrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.array(*get_trigram(start)).alias("words"), start.alias("start")
        ),
    )
    repeated_starts = _values_with_duplicate_keys(
        trigrams, lambda entry: entry["words"], lambda entry: entry["start"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated_starts, lambda start: F.sequence(start, start + 2))
            )
        )
    )


def _values_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column], value: Callable[[Column], Column]
) -> Column:
    """Return the distinct values of items with a duplicate key. Items must sort by their key first."""

    def collect_adjacent_duplicates(sorted_items: Column) -> Column:
        dup_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_items) - 1),
            lambda i: key(sorted_items[i]) == key(sorted_items[i - 1]),
        )
        dup_indices = F.when(F.size(sorted_items) > 1, dup_indices).otherwise(F.array())
        return F.flatten(
            F.transform(
                dup_indices,
                lambda i: F.array(value(sorted_items[i - 1]), value(sorted_items[i])),
            )
        )

    return F.array_distinct(let(F.sort_array(items), collect_adjacent_duplicates))


def _total_chars(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts)).cast("long")


def _count_occurrences(text: Column, substrings: tuple[str, ...]) -> Column:
    """Count occurrences of the substrings. Most lines have none, which a byte search detects much faster than a regex."""

    def count_substring(substring: str) -> Column:
        removed_bytes = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit(substring))
        )
        return F.when(
            text.contains(substring.strip()), removed_bytes / len(substring.encode())
        ).otherwise(0)

    return sum(map(count_substring, substrings)).cast("long")


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
