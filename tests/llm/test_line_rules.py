import random
import re
from collections import Counter

import pytest

from dinelens.llm.line_rules import (
    BOILERPLATE_PHRASES,
    REMOVAL_REASONS,
    NAVIGATION_LINES,
    LineRules,
    clean_lines,
)
from tests.helpers import collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    documents,
    get_executed_plan,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def fault(line):
    if not line.strip():
        return None
    if len(line) <= 200 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    n_items = 1 + sum(map(line.count, ("|", " > ", " » ", " · ", " • ")))
    normalized = line.lower().strip(
        "".join(char for char in line if not char.isalnum())
    )
    if (
        len(line) <= 200
        and normalized in NAVIGATION_LINES
        or n_items >= 3
        and len(line) <= 30 * n_items
    ):
        return "navigation"
    last_sentence_end = max(
        (
            line.rfind(terminator) + 2
            for terminator in (". ", "! ", "? ")
            if terminator in line
        ),
        default=0,
    )
    is_terminated = line.rstrip().rstrip("\"'”’»)]").endswith(tuple(".!?…:;。！？؟।"))
    if (
        10 * sum(map(line.count, "#*$%&|<>")) > len(line)
        or not is_terminated
        and 2 * last_sentence_end < len(line)
    ):
        return "punctuation"
    return None


def test_clean_lines_matches_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "Home",
        "log in",
        " | ",
        " » ",
        "Terms of Use",
        "##",
        "word",
        " ",
        "! ",
        ".",
        ")",
        generate_text(0, 9),
        "é" * 150,
    ]

    def random_line(seed):
        return (
            generate_text(seed, rng.randint(3, 30))
            if rng.random() < 0.5
            else "".join(rng.choices(fragments, k=seed % 6))
        )

    texts = [
        "\n".join(random_line(rng.randrange(10**6)) for _ in range(14))
        for _ in range(300)
    ]
    rows = collect_sorted_dicts(clean_lines(documents(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        lines = text.split("\n")
        removed_chars = sum(len(line) for line in lines if fault(line))
        assert row["clean_text"] == "\n".join(line for line in lines if not fault(line))
        assert [row[f"{name}_lines"] for name in REMOVAL_REASONS] == [
            [*map(fault, lines)].count(name) for name in REMOVAL_REASONS
        ]
        assert row["kept"] == (
            10 * removed_chars <= 3 * len("".join(lines))
            and not reference_metrics(text)[-1]
        )
    assert 30 < sum(row["kept"] for row in rows) < 270


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é ", "\n", "#", "|\t", "😀", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=size)) for size in range(200)),
    ]
    # Use enough distinct trigrams to cause hash collisions.
    texts.append(generate_text(0, 200_000))
    cleaned_df = clean_lines(documents(spark, texts)).orderBy("doc_id")
    assert collect_tuples(cleaned_df, *METRIC_COLUMNS) == [
        reference_metrics(text or "") for text in texts
    ]


def test_each_rule_removes_matching_lines(spark):
    # Synthetic web page lines, mapped to their expected removal reasons.
    expected_reasons = {
        "This site uses cookies.": "boilerplate",
        "© 2020. All Rights Reserved": "boilerplate",
        "Home | News | Contact": "navigation",
        "Shop » Shoes » Boots": "navigation",
        "[Read more...]": "navigation",
        "buy### now$$$ cheap%%%.": "punctuation",
        "a heading without an end": "punctuation",
        "“A sentence in quotes.”\r": None,
        "A long first sentence that is followed by a cut. And th": None,
        "They went home.": None,
        f"The privacy policy was debated. {generate_text(1, 60)}": None,
        " ": None,
    }
    for row, (line, reason) in zip(
        collect_sorted_dicts(
            clean_lines(documents(spark, [f"Hi.\n{line}" for line in expected_reasons]))
        ),
        expected_reasons.items(),
    ):
        matched_rules = [
            rule
            for rule in ("boilerplate", "navigation", "punctuation")
            if row[f"{rule}_lines"]
        ]
        assert (matched_rules, row["clean_text"]) == (
            ([reason], "Hi.") if reason else ([], f"Hi.\n{line}")
        )


@pytest.mark.parametrize("junk_chars, kept", [(300, True), (301, False)])
def test_rejects_document_only_above_removal_threshold(spark, junk_chars, kept):
    text = generate_text(2, 200)[:699] + ".\n" + "x" * junk_chars
    [row] = collect_sorted_dicts(clean_lines(documents(spark, [text])))
    assert (row["base_failed"], row["kept"]) == (False, kept)
    assert row["lost_share"] == pytest.approx(junk_chars / (700 + junk_chars))


def test_rules_can_be_disabled(spark):
    rules = LineRules(boilerplate_phrases=(), navigation_lines=(), min_words=1)
    [row] = collect_sorted_dicts(
        clean_lines(documents(spark, ["Terms of use.\nHome."]), rules)
    )
    assert (row["kept"], row["clean_text"]) == (True, "Terms of use.\nHome.")


def test_handles_duplicates_empty_input_and_column_name_collisions(spark):
    docs_df = documents(spark, [None, generate_text(3, 60)], "KEPT", "fields", "line")
    rows = collect_sorted_dicts(clean_lines(docs_df.union(docs_df)))
    assert [(row["kept"], row["fields"], row["line"]) for row in rows] == [
        (kept, "extra", "extra") for kept in (False, False, True, True)
    ]
    assert clean_lines(docs_df.limit(0)).count() == 0


def test_filter_on_kept_runs_in_single_pass_without_udfs_or_shuffle(spark, test_data):
    docs_df = spark.read.parquet(str(test_data / "sf0.001/documents.parquet"))
    plan = get_executed_plan(clean_lines(docs_df).where("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
