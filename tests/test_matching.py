"""Compare term matching with a brute-force scan of every text position."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dinelens.functions import matching
from dinelens.operators import lexicon as lexicon_module
from dinelens.operators.corpus import Corpus, find_frequent_words
from dinelens.operators.lexicon import Lexicon
from dinelens.plans.terms import zip_term_hits
from tests import awkward
from tests.helpers import make_df, make_lexicon_df, collect_tuples

TEXTS = [
    *awkward.WORDS,
    " ".join(awkward.WORDS),
    "".join(awkward.WORDS),
    "ice",
    " cream",
    "",
    None,
]


def is_word_char(text, i):
    return 0 <= i < len(text) and (
        text[i] == "_" or unicodedata.category(text[i])[0] in "LN"
    )


def brute_force_matches(text, terms, mixed_case=False):
    matches = []
    for term in set(terms) - {None, "", "*"}:
        is_prefix = term.endswith("*")
        haystack = text or ""
        needle = term.removesuffix("*")
        if is_prefix or not mixed_case:
            haystack = haystack.lower()
            needle = needle.lower()
        for start in range(len(haystack)):
            end = start + len(needle)
            if haystack.startswith(needle, start) and not is_word_char(
                haystack, start - 1
            ):
                while is_prefix and is_word_char(haystack, end):
                    end += 1
                if not is_word_char(haystack, end):
                    matches.append((term, haystack[start:end]))
    return sorted(matches)


def assert_matches(spark, texts, terms, mixed_case=False):
    lexicon = Lexicon(make_lexicon_df(spark, terms), mixed_case)
    texts_df = make_df(spark, enumerate(texts), "i bigint, text string").coalesce(1)
    actual = collect_tuples(lexicon.find(texts_df, with_words=True), "i", "matches")
    assert {
        i: sorted((m["term"], m["word"]) for m in matches) for i, matches in actual
    } == {
        i: brute_force_matches(text, terms, mixed_case) for i, text in enumerate(texts)
    }


@pytest.mark.parametrize("mixed_case", [False, True])
@pytest.mark.parametrize("max_shipped", [1000, 3])
def test_both_matching_strategies_find_every_occurrence(
    spark, monkeypatch, max_shipped, mixed_case
):
    monkeypatch.setattr(lexicon_module, "MAX_SHIPPED_TERMS", max_shipped)
    assert_matches(spark, TEXTS, awkward.TERMS, mixed_case)


@pytest.mark.parametrize("mixed_case", [False, True])
def test_sharded_lexicon_finds_every_occurrence(spark, monkeypatch, mixed_case):
    monkeypatch.setattr(lexicon_module, "SHARD_TERMS", 2)
    assert_matches(spark, TEXTS, awkward.TERMS, mixed_case)


def test_million_term_lexicon_matches_without_shuffling_text(spark):
    word_template = "lower(conv(xxhash64({}), 10, 36))"
    term_expr = f"{word_template.format('id')} || if(id % 2 = 0, '*', '') as term"
    lexicon = Lexicon(spark.range(1_000_000).selectExpr("id as line_id", term_expr))
    text_expr = f"concat_ws(' ', 'no', upper({word_template.format('id')}), {word_template.format('id + 1')} || 's') as text"
    actual = lexicon.find(spark.range(0, 1_500_000, 75).selectExpr("id", text_expr))

    assert (
        lexicon.size == 1_000_000
        and "Exchange" not in actual._jdf.queryExecution().executedPlan().toString()
    )
    counts = dict(collect_tuples(actual.selectExpr("id", "size(matches) as matches")))
    assert counts == {i: (i < 1_000_000) * (1 + i % 2) for i in range(0, 1_500_000, 75)}


def test_matches_terms_beyond_dense_trie_states(spark, monkeypatch):
    monkeypatch.setattr(matching, "DENSE_STATES", 5)
    assert_matches(spark, TEXTS, awkward.TERMS)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aAb_ -*é𝐀🙂\n\0", max_size=30), min_size=20, max_size=40),
    st.lists(st.text("aAb -*é🙂", max_size=3), min_size=10, max_size=30),
)
def test_random_terms_in_random_texts(spark, texts, terms):
    assert_matches(spark, texts, terms)


def test_large_lexicon_lists_every_term(spark, monkeypatch):
    monkeypatch.setattr(lexicon_module, "MAX_SHIPPED_TERMS", 1)
    lexicon = Lexicon(make_lexicon_df(spark, ["b", "a*", "b", ""]))
    assert sorted(collect_tuples(lexicon.for_each_term(spark.range(2)))) == [
        (0, "a*"),
        (0, "b"),
        (1, "a*"),
        (1, "b"),
    ]


def test_text_is_scanned_once_and_never_shuffled(spark, test_data, capsys):
    zip_term_hits(spark, str(test_data / "sf0.001")).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert sum("ArrowEvalPython" in node for node in plan_nodes) == 1
    assert not any("Exchange" in node and "text#" in node for node in plan_nodes)
    assert any(
        "ReadSchema: struct<business_id:string,text:string>" in node
        for node in plan_nodes
    )


def test_approximate_distinct_author_count_is_within_tolerance(spark):
    reviews = spark.range(30_000).selectExpr(
        "string(id % 2) as business_id",
        "case when id < 5 then null when id < 9 then '' else string(id div 3) end as user_id",
        "case when id < 5 then 'ale' when id < 9 then 'soy' else 'tea tea' end as text",
    )
    businesses = make_df(
        spark, [("0", "z"), ("1", "z")], "business_id string, postal_code string"
    )
    actual = Corpus(reviews, businesses, 0).term_authors(
        Lexicon(make_lexicon_df(spark, ["ale", "soy", "tea"]))
    )
    ale, soy, tea = sorted(collect_tuples(actual, "term", "hits", "authors"))
    assert (ale, soy) == (("ale", 5, 0), ("soy", 4, 1))
    assert tea == ("tea", 29_991, pytest.approx(9_997, rel=0.03))


def test_frequent_words_flag_lexicon_coverage(spark):
    reviews = make_df(
        spark, [("Teas teas ice, ICE ice rare",), (None,), ("ale ale",)], "text string"
    )
    lexicon = Lexicon(make_lexicon_df(spark, ["TEA*", "ice cream", "ale"]))
    assert sorted(collect_tuples(find_frequent_words(reviews, lexicon, one_in=4))) == [
        ("ale", 2, True),
        ("ice", 3, False),
        ("teas", 2, True),
    ]
