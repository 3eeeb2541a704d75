"""Word counts per zip code, tested on synthetic reviews."""

from dinelens.operators import corpus
from dinelens.sources.storage import materialize
from tests.helpers import assert_rows_equal, make_df
from tests.shuffles import run_with_shuffle_metrics


def test_counts_words_per_zip_code_without_per_business_aggregation(
    large_spark, monkeypatch
):
    words = [f"w{i}" for i in range(50)]
    reviews = [(str(i), " ".join(words * 2)) for i in range(1000)] + [
        ("0", None),
        ("1", "..."),
        (None, "w1"),
    ]
    businesses = [(str(i), "large") for i in range(990)] + [
        ("0", "large"),
        ("1", ""),
        ("2", None),
    ]
    review_corpus = corpus.Corpus(
        materialize(make_df(large_spark, reviews, "business_id string, text string")),
        make_df(large_spark, businesses, "business_id string, postal_code string"),
        min_chars=1,
    )
    actual, shuffles = run_with_shuffle_metrics(review_corpus.word_counts, monkeypatch)
    expected_counts = [
        (zip_code, word, count)
        for zip_code, count in (("large", 991), ("", 1))
        for word in words
    ]
    assert_rows_equal(actual, [*expected_counts, ("large", None, 992), ("", None, 2)])
    assert max(shuffle.rows for shuffle in shuffles) < 1000 * 50 / 5
