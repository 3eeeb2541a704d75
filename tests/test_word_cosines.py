"""Word suggestions from sparse vectors: many contexts, each shared by only a few words and terms."""

from dinelens.models import meanings
from dinelens.operators.lexicon import Lexicon
from dinelens.sources.storage import materialize
from tests.helpers import assert_rows_equal, make_lexicon_df
from tests.shuffles import run_with_shuffle_metrics


def test_words_and_terms_without_shared_context_are_never_paired(spark, monkeypatch):
    vectors_df = spark.range(6000).selectExpr(
        "'w' || id as word",
        "10L as occurrences",
        "'>c' || (id % 3000) as context",
        "1d as weight",
    )
    lexicon = Lexicon(make_lexicon_df(spark, [f"w{i}" for i in range(30)]))
    actual, shuffles = run_with_shuffle_metrics(
        lambda: meanings.suggest_words(materialize(vectors_df), lexicon), monkeypatch
    )
    assert_rows_equal(
        actual, [(f"w{i}", 1, f"w{i + 3000}", 1.0, 10) for i in range(30)]
    )
    assert max(shuffle.rows for shuffle in shuffles) <= 6000
