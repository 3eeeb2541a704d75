import random

import pytest

from dinelens.llm import url_filter
from dinelens.llm.url_filter import apply_url_rules
from tests.helpers import make_df, collect_tuples
from tests.llm.texts import collect_sorted_dicts

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    result_df = apply_url_rules(
        make_df(spark, enumerate(urls), "id bigint, url string"),
        make_df(spark, rules, RULES_SCHEMA),
        **options,
    )
    return collect_tuples(result_df.orderBy("id"), "host", "path", "rule", "verdict")


@pytest.mark.parametrize("session, prefix_bytes", [("spark", 4), ("large_spark", 1)])
def test_rule_join_matches_brute_force(request, session, prefix_bytes):
    rng = random.Random(2)

    def random_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(
            rng.choices(["x", "y", "/"], k=rng.randint(0, max_depth))
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    url_parts = [random_host_and_path(5) for _ in range(400)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}?q=/x" for host, path in url_parts]
    assert (
        run_url_filter(
            request.getfixturevalue(session), urls, rules, prefix_bytes=prefix_bytes
        )
        == expected
    )


def test_urls_equivalent_under_rules_are_deduplicated_before_expansion(
    large_spark, monkeypatch
):
    original_expand = url_filter._expand
    stem_counts = []

    def expand_spy(stems, shapes):
        stem_counts.append(stems.count())
        return original_expand(stems, shapes)

    monkeypatch.setattr(url_filter, "_expand", expand_spy)
    urls = [f"http://site{i}.a.com/{('en', 'fr')[i % 2]}/page{i}" for i in range(300)]
    verdicts = run_url_filter(
        large_spark, urls, [("com", "/", "allow"), ("a.com", "/en/", "block")]
    )
    assert [verdict for *_, verdict in verdicts] == ["block", "allow"] * 150
    assert stem_counts == [2]


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "x." * 50_000 + "a.com"
    long_path = "/en/" + "y/" * 50_000
    cases = {
        None: ("", "", None, "block"),
        "a.com/en/": ("", "", None, "block"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://b.org?x=/": ("b.org", "", "b.org", "allow"),
        "HTTP://ÉX.A.COM/en/Page#/z": ("Éx.a.com", "/en/Page", "a.com/en/", "allow"),
        "http://a.com/EN/": ("a.com", "/EN/", None, "block"),
        "http://nota.com/en/": ("nota.com", "/en/", None, "block"),
        "x://c.net/r\n/http://a.com/en/": (
            "c.net",
            "/r\n/http://a.com/en/",
            "c.net/r",
            "block",
        ),
        f"http://{long_host}{long_path}": (long_host, long_path, "a.com/en/", "allow"),
    }
    rules = [("A.com", "/en/", "allow")] * 2 + [
        ("b.org", None, "allow"),
        ("c.net", "r", "allow"),
        ("c.net", "/r", "block"),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    assert run_url_filter(spark, cases, rules, default="block") == list(cases.values())


def test_handles_duplicates_empty_input_and_column_name_collisions(spark):
    schema = "url string, verdict string, place string, winner string, stem string"
    pages_df = make_df(spark, [("http://a.com/", "x", "y", "z", "s")] * 2, schema)
    rules_df = make_df(spark, [("com", "/", "block")], RULES_SCHEMA)
    rows = collect_sorted_dicts(apply_url_rules(pages_df, rules_df), "url")
    assert [
        (row["verdict"], row["place"], row["winner"], row["stem"]) for row in rows
    ] == [("block", "y", "z", "s")] * 2
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert (
        collect_tuples(apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 2
    )
