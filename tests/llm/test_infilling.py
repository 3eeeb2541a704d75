import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from dinelens.llm.infilling import (
    GRAPHEME_PATTERN,
    WORD_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, documents, get_executed_plan, generate_text

RESULT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")

MARKER_LIKE_TEXTS = [
    "<P>",
    "a\n<S>\nb",
    "<M>\n",
    "<\nP>\n<S\n>\n<",
    "<p>\n<s>\n<M",
    "S>\n<",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *MARKER_LIKE_TEXTS,
    *(
        f"é😀\r\n{generate_text(i, 40)}".replace(". ", ".\n") + "\n" * (i % 3)
        for i in range(60)
    ),
]


def reference_infill(doc_id, text, config=InfillingConfig()):
    text = text or ""
    units = regex.findall(config.unit, text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_split_hash, second_split_hash, sample_hash, order_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    parts = {
        "p": "".join(units[:start]),
        "s": "".join(units[end:]),
        "m": "".join(units[start:end]),
    }
    form = "spm" if order_hash % 100 < config.suffix_first_percent else "psm"
    markers = dict(zip("psm", config.markers))
    return (
        doc_id,
        len(units),
        form,
        len(parts["p"]),
        len(parts["m"]),
        "".join(markers[c] + parts[c] for c in form),
    )


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(WORD_PATTERN, 60, 20, seed=1),
        InfillingConfig(GRAPHEME_PATTERN, markers=("«pre»", "(.*)", "«mid»")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, how):
    fim_df = fill_in_middle(documents(spark, TEXTS), how)
    result = fim_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), how)
    ).toArrow()
    assert sorted(collect_tuples(result, *RESULT_COLUMNS)) == [
        reference_infill(i, text, how) for i, text in enumerate(TEXTS)
    ]
    assert all(
        restored == (text or "")
        for text, restored in collect_tuples(result, "text", "restored")
    )
    assert set(result["form"].to_pylist()) == {"plain", "psm", "spm"}


def test_handles_long_texts_null_ids_duplicates_and_column_name_collisions(spark):
    texts = [
        "a\nb\nc",
        "é\n" * 500_000,
        "😀" * 1_000_000,
        "\n" * 300_000 + "x" * 300_000,
    ]
    docs = documents(spark, texts, "n", "form", "OUTPUT", "cuts", "fields")
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(0)))
    fim_df = fill_in_middle(docs.union(docs)).select(*RESULT_COLUMNS, "cuts", "fields")
    assert_rows_equal(
        collect_tuples(fim_df),
        [
            (*reference_infill(i or None, text), "extra", "extra")
            for i, text in enumerate(texts)
        ]
        * 2,
    )


def test_text_not_matching_unit_pattern_stays_plain_without_backtracking(spark):
    fim_df = fill_in_middle(
        documents(spark, ["a" * 5000 + "!"]), InfillingConfig(unit="a+|aa")
    )
    assert collect_tuples(fim_df, "n", "form") == [(0, "plain")]


def test_handles_empty_input_and_evaluates_udf_once_without_shuffle(spark):
    assert collect_tuples(fill_in_middle(documents(spark, []))) == []
    plan = get_executed_plan(
        fill_in_middle(documents(spark, TEXTS)).where("form != 'plain'")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "a*"},
        {"percent": 101},
        {"markers": ("<P>", "<P>", "<M>")},
        {"markers": ("aba", "<S>", "<M>")},
    ],
)
def test_rejects_invalid_or_irreversible_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
