import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinelens.llm.importance import (
    ImportanceModel,
    fit_importance_model,
    kth_largest,
    resample,
    add_importance_weights,
)
from dinelens.llm.queries import DEFAULT_QUALITY_SHARE, resample_by_quality
from dinelens.llm.training import sample_labelled_texts
from tests.helpers import make_df, collect_tuples
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    documents,
    generate_text,
)

CLEAN_TEXTS = [generate_text(seed, 60) for seed in range(60)]
# Synthetic low-quality texts.
NOISY_TEXTS = [
    generate_text(seed, 60).replace(" ", separator)
    for seed in range(100, 110)
    for separator in (" | ", "### ")
]


def grams(text):
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text.lower())
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_match_log_ratio_of_unhashed_models(spark):
    raw = ["A b, c.", "b c b c!!", "é", ""]
    target = ["a b", "c b c."]
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in grams(text))
        for texts in (raw, target)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in grams(text)
        )
        for text in raw
    ]
    model = fit_importance_model(documents(spark, raw), documents(spark, target))
    assert [
        row["log_weight"]
        for row in collect_sorted_dicts(
            add_importance_weights(documents(spark, raw), model)
        )
    ] == pytest.approx(expected, abs=1e-4)


def test_resampling_generalizes_beyond_target_texts(spark):
    docs = documents(spark, CLEAN_TEXTS + NOISY_TEXTS)
    rows = collect_sorted_dicts(
        resample(
            docs, fit_importance_model(docs, documents(spark, CLEAN_TEXTS[:30])), 0.75
        )
    )
    assert [row["kept"] for row in rows] == [True] * len(CLEAN_TEXTS) + [False] * len(
        NOISY_TEXTS
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 2 = 0, 'two words', 'word') as text"
    )
    sample_df = resample(
        docs, ImportanceModel(np.full(8, math.log(3) / 2)), 0.05
    ).where("kept")
    text_counts = Counter(text for (text,) in collect_tuples(sample_df, "text"))
    assert text_counts.total() == 2000
    assert text_counts["two words"] / 2000 == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("share", [0.3, 0.8, 0.95])
def test_sample_matches_top_k_of_full_sort_with_blank_texts_last(spark, share):
    docs = documents(spark, CLEAN_TEXTS + NOISY_TEXTS + [None, "", " ", "\n\t"] * 5)
    rows = collect_sorted_dicts(
        resample(docs, ImportanceModel(np.linspace(-0.2, 0.1, 64)), share)
    )
    ranked = sorted(rows, key=lambda row: -row["sample_key"])
    assert [row["kept"] for row in ranked] == [
        rank < round(100 * share) for rank in range(100)
    ]
    assert {row["doc_id"] for row in ranked[80:]} == set(range(80, 100))


def test_resample_by_quality_with_single_class_labels(spark):
    docs = documents(spark, CLEAN_TEXTS + NOISY_TEXTS)
    positive_labels, negative_labels = (
        spark.range(30).selectExpr("id as doc_id", f"{quality} as quality")
        for quality in (1, 0)
    )
    assert resample_by_quality(docs, positive_labels).where("kept").count() == round(
        DEFAULT_QUALITY_SHARE * 80
    )
    assert [
        row["kept"]
        for row in collect_sorted_dicts(
            resample_by_quality(docs, positive_labels, share=0.75)
        )
    ] == [True] * 60 + [False] * 20
    with pytest.warns(UserWarning, match="all documents are kept"):
        assert resample_by_quality(docs, negative_labels).where("kept").count() == 80
    with pytest.raises(ValueError, match="no target"):
        resample_by_quality(docs, negative_labels, share=0.5)


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    values = [-1e12, 0.0, 1.0, 1.0, math.nextafter(1.0, 2), 1.5]
    df = make_df(spark, [(value,) for value in values], "value double")
    assert [kth_largest(df, F.col("value"), k) for k in (2, 4, 6)] == values[-2::-2]


@pytest.mark.parametrize("share, kept", [(0, 0), (0.5, 12), (0.51, 14), (1, 24)])
def test_handles_edge_case_rows_and_column_name_collisions(spark, share, kept):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(0, 100_000), "no id"],
        "kept",
        "sample_key",
        "fields",
    )
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(11)))
    rows = collect_sorted_dicts(
        resample(docs.union(docs).coalesce(2), ImportanceModel(np.full(8, 0.25)), share)
    )
    assert (
        rows[::2] == rows[1::2]
        and rows[0]["log_weight"] == 0
        and rows[0]["fields"] == "extra"
    )
    assert sum(row["kept"] for row in rows) == kept


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = fit_importance_model(documents(spark, CLEAN_TEXTS), empty_df)
    assert not model.log_ratios.any()
    assert resample(empty_df, model, 0.5).count() == 0


def test_labelled_sample_is_bounded_and_keeps_minority_class(spark):
    docs = make_df(spark, [(i, str(i)) for i in range(1000)], DOCS_SCHEMA)
    labels = make_df(
        spark,
        [(i, int(i < 10)) for i in range(1000)] + [(0, 1), (None, 1), (5, None)],
        "doc_id bigint, mark bigint",
    )
    label_counts = Counter(
        label
        for (label,) in collect_tuples(
            sample_labelled_texts(docs, labels, "mark", 100), "label"
        )
    )
    assert label_counts[1] == 10 and 30 <= label_counts[0] <= 90


def test_unmatched_labels_do_not_affect_sample(spark):
    docs = make_df(spark, [(i, str(i)) for i in range(1000)], DOCS_SCHEMA)
    matching_labels, all_labels = (
        spark.range(count).selectExpr("id as doc_id", "id % 2 as mark")
        for count in (1000, 2_000_000)
    )
    expected, actual = (
        sorted(collect_tuples(sample_labelled_texts(docs, labels, "mark", 200)))
        for labels in (matching_labels, all_labels)
    )
    assert expected == actual and len(expected) > 150
