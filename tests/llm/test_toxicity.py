import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dinelens.llm.logistic import fit_logistic, sigmoid
from dinelens.llm.toxicity import (
    CharNgramFeaturizer,
    fit_toxicity_model,
    g_statistic,
    log_count_ratios,
    score_toxicity,
)
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    documents,
    generate_text,
)

EXAMPLES_SCHEMA = "text string, label bigint"


def example(seed, toxic, length=80):
    """Generate a text, inserting synthetic insults at random positions if `toxic` is set."""
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for _ in range(toxic * length // 30):
        words.insert(
            rng.randrange(length),
            rng.choice(["Grobz", "fnurk", "blyx"]) + rng.choice(["", "er", "ing", "a"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (example(seed, seed % 5 == 0, 30 + seed // 2), int(seed % 5 == 0))
        for seed in range(200)
    ]
    return fit_toxicity_model(
        make_df(spark, [*rows, (None, 0), ("grobz", None)], EXAMPLES_SCHEMA)
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (seed, seed % 2, length) for seed in range(1000, 1020) for length in (40, 300)
    ]
    cases += [(0, 0, 200_000), (1, 1, 20_000)]
    rows = collect_sorted_dicts(
        score_toxicity(documents(spark, [example(*case) for case in cases]), model)
    )
    assert [row["predicted"] for row in rows] == [toxic for _, toxic, _ in cases]


@pytest.mark.parametrize("max_entries", [5_000_000, 15_000])
def test_model_is_robust_to_near_duplicate_training_examples(spark, max_entries):
    rows = [(example(seed, seed % 2, 30 + seed // 2), seed % 2) for seed in range(300)]
    rows += [
        (f"{example(group, 1, 60)} {generate_text(group, 40, 'vo')} {copy}", 1)
        for group in range(3)
        for copy in range(20)
    ]
    fitted_model = fit_toxicity_model(
        make_df(spark, rows, EXAMPLES_SCHEMA), max_entries=max_entries
    )
    scored = collect_sorted_dicts(
        score_toxicity(
            documents(spark, [example(seed, seed % 2) for seed in range(1000, 1040)]),
            fitted_model,
        )
    )
    assert [row["predicted"] for row in scored] == [0, 1] * 20


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.exponential(size=(600, 30)) * (
        rng.random((600, 30)) < np.geomspace(0.5, 0.005, 30)
    )
    labels = (features[:, 0] + rng.normal(size=600) > 1.5).astype(int)
    rows, columns = np.nonzero(features)
    weights, intercept = fit_logistic(
        np.searchsorted(rows, range(601)),
        columns,
        features[features > 0],
        labels,
        30,
        0.5,
    )
    residuals = (
        (sigmoid(features @ weights + intercept) - labels)
        * 300
        / np.bincount(labels)[labels]
    )
    assert (
        np.abs([*(features.T @ residuals + 0.5 * weights), residuals.sum()]).max()
        < 0.05
    )


def test_scores_match_dense_fit_on_unhashed_ngrams(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(["kari", "tomu", "Grobz", "fnurk"], [9, 9, i % 2, i % 2], k=12)
        )
        for i in range(140)
    ]
    labels = np.arange(100) % 2
    padded = [f" {text.lower()} " for text in texts]
    bags = [
        Counter(text[start : start + 3] for start in range(len(text) - 2))
        for text in padded
    ]
    counts = np.array([[bag[ngram] for ngram in sum(bags, Counter())] for bag in bags])
    doc_freqs = np.array(
        [(counts[:100][labels == label] > 0).sum(axis=0) for label in (0, 1)]
    )
    ratios = np.log(
        (doc_freqs[1] + 1)
        / (doc_freqs[1] + 1).sum()
        / ((doc_freqs[0] + 1) / (doc_freqs[0] + 1).sum())
    )
    ratios *= g_statistic(doc_freqs, np.array([50, 50])) >= 15
    half_saturation = 2 + np.array([[len(text)] for text in texts]) / 500
    features = np.column_stack(
        [counts / (counts + half_saturation) * ratios, np.ones(140)]
    )
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0.2] * len(ratios) + [0])
    train_features = features[:100]
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-train_features @ weights))
        hessian = (
            train_features.T * probabilities * (1 - probabilities) @ train_features
            + ridge
        )
        weights -= np.linalg.solve(
            hessian, train_features.T @ (probabilities - labels) + ridge @ weights
        )

    assert len(set(zip(texts, labels))) == 100
    fitted_model = fit_toxicity_model(
        make_df(spark, zip(texts, labels.tolist()), EXAMPLES_SCHEMA),
        CharNgramFeaturizer(orders=(3,)),
    )
    scores = [
        row["score"]
        for row in collect_sorted_dicts(
            score_toxicity(documents(spark, texts), fitted_model)
        )
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=2e-3)


def test_toxic_suffix_increases_score_of_long_text(spark, model):
    clean_text = example(1, 0, 2000)
    clean_row, suffixed_row = collect_sorted_dicts(
        score_toxicity(
            documents(spark, [clean_text, f"{clean_text} grobz fnurk blyx"]), model
        )
    )
    assert suffixed_row["score"] > clean_row["score"]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS, "score", "fields")
    rows = collect_sorted_dicts(score_toxicity(docs_df.union(docs_df), model))
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row["score"] < 0.7 and row["predicted"] == 0 and row["fields"] == "extra"
        for row in rows
    )
    assert rows[0]["score"] == pytest.approx(
        1 / (1 + np.exp(-model.intercept)), abs=1e-6
    )
    assert (
        collect_sorted_dicts(
            score_toxicity(docs_df, model, threshold=rows[0]["score"])
        )[0]["predicted"]
        == 1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "rows, share", [([], 0.5), ([(f"calm words {i}", 0) for i in range(8)] * 2, 0.1)]
)
def test_score_falls_back_to_smoothed_prior_without_informative_features(
    spark, rows, share
):
    [row] = collect_sorted_dicts(
        score_toxicity(
            documents(spark, ["anything"]),
            fit_toxicity_model(make_df(spark, rows, EXAMPLES_SCHEMA)),
        )
    )
    assert row["score"] == pytest.approx(share)


def test_hash_buckets_match_distinct_ngrams_per_text():
    texts = ["", "a", "Abab\nabab", "é😀x", generate_text(0, 30)]
    featurizer = CharNgramFeaturizer(bits=30)
    buckets, row_indices = featurizer.present(pa.array(texts))
    for i, text in enumerate(texts):
        padded = f" {text.lower()} ".replace("\n", " ")
        assert (row_indices == i).sum() == len(
            {
                padded[start : start + n]
                for n in featurizer.orders
                for start in range(len(padded) - n + 1)
            }
        )
        assert (
            buckets[row_indices == i].tolist()
            == featurizer.present(pa.array([text]))[0].tolist()
        )


def test_log_count_ratios_and_g_statistic_match_known_values():
    counts = np.array([[1, 5, 0], [9, 5, 0]])
    assert log_count_ratios(counts) == pytest.approx(
        [np.log((10 / 16) / (2 / 8)), np.log((6 / 16) / (6 / 8)), 0]
    )
    assert g_statistic(counts, np.array([10, 10])) == pytest.approx(
        [4 * (np.log(1 / 5) + 9 * np.log(9 / 5)), 0, 0]
    )
