import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinelens.llm.hashing import GOLDEN_RATIO_64, mix64
from dinelens.llm.queries import fingerprint_report
from dinelens.llm.winnowing import (
    WinnowingConfig,
    find_copied_passages,
    fingerprint,
    jaccard_similarity,
    window_minima,
)
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.test_skew import session_with_config


def random_letters(seed, count):
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyzé😀", k=count)
    )


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(1, 12))
def test_window_minima_selects_rightmost_minimum(values, window):
    window = min(window, len(values))
    starts = range(len(values) - window + 1)
    expected = {
        min(range(start, start + window), key=lambda i: (values[i], -i))
        for start in starts
    }
    assert window_minima(np.array(values, np.uint64) << 32, window).tolist() == sorted(
        expected
    )


def winnow_naively(text, k=25, window=40):
    """Return reference hashes and positions by hashing each k-gram from scratch and scanning every window."""
    code_points = [
        (position, ord(char))
        for position, char in enumerate(text.lower())
        if not char.isspace()
    ]
    grams = [
        code_points[start : start + k]
        for start in range(max(len(code_points) - k + 1, bool(code_points)))
    ]
    sums = [
        sum((code + 1) * int(GOLDEN_RATIO_64) ** i for i, (_, code) in enumerate(gram))
        % 2**64
        for gram in grams
    ]
    hashes = mix64(np.array(sums, np.uint64))
    windows = (
        range(len(grams))[start : start + window]
        for start in range(max(len(grams) - window + 1, bool(grams)))
    )
    selected = sorted(
        {min(indices, key=lambda i: (hashes[i] >> 32, -i)) for indices in windows}
    )
    return hashes[selected].view(np.int64).tolist(), [grams[i][0][0] for i in selected]


@pytest.mark.parametrize(
    "ids", [[], [7], [None, None, -(2**63), 5, 5, 5, 2**62, 2**62 + 1, *range(-9, 40)]]
)
def test_report_matches_naive_winnowing_in_id_order(spark, ids):
    texts = [
        generate_text(0, 60).title(),
        None,
        "",
        "a",
        random_letters(0, 30),
        "ab " * 90,
        random_letters(1, 900),
        f"{random_letters(1, 700)}!",
    ]
    rows = [(key, texts[i % 8], "extra", "extra") for i, key in enumerate(ids)]
    session = session_with_config(spark, execution_arrow_maxRecordsPerBatch=3)
    docs = make_df(
        session, rows, "doc_id bigint, text string, range string, edited string"
    )
    report = fingerprint_report(docs, F.concat("text", F.left("next_text", F.lit(99))))

    def jaccard(left, right):
        return len({*left} & {*right}) / len({*left, *right}) if left or right else 1.0

    sorted_rows = sorted(
        (key is not None, key or 0, text or "", key) for key, text, *_ in rows
    )
    expected = []
    for (*_, text, key), (*_, next_text, _) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = text + next_text[:99]
        (hashes, positions), (edited_hashes, edited_positions), (next_hashes, _) = map(
            winnow_naively, (text, edited, next_text)
        )
        hash_strings = [
            hashlib.sha256(edited.encode()).hexdigest(),
            *(" ".join(map(str, values)) for values in (hashes, edited_hashes)),
        ]
        similarities = jaccard(hashes, edited_hashes), jaccard(hashes, next_hashes)
        expected.append(
            (key, len(text), *hash_strings, *similarities, positions, edited_positions)
        )
    assert (
        get_executed_plan(report).count("Exchange shufflepartitionid") <= 1
        and get_executed_plan(report).count("Sort [") <= 1
    )
    assert_rows_equal(collect_tuples(report), expected)


def test_shared_passage_at_guarantee_threshold_is_always_located(spark):
    config = WinnowingConfig(k=8, window=9)
    passages = [random_letters(seed, 8 + 9 - 1) for seed in range(200)]
    texts = [
        f"{random_letters(-i, i % 50)} {passage[:5].upper()}\n{passage[5:]}{random_letters(i + 0.5, 30)}"
        for i, passage in enumerate(passages, 1)
    ]
    rows = collect_sorted_dicts(fingerprint(documents(spark, passages + texts), config))
    for passage_row, doc_row in zip(rows, rows[len(passages) :]):
        [hash_value], [position] = passage_row["hashes"], passage_row["positions"]
        match_position = doc_row["positions"][doc_row["hashes"].index(hash_value)]
        assert (
            "".join(doc_row["text"][match_position:].lower().split())[:8]
            == passage_row["text"][position : position + 8]
        )


def test_fingerprints_cover_long_text_at_expected_density(spark):
    [row] = collect_sorted_dicts(
        fingerprint(documents(spark, [random_letters(0, 1_000_000)]))
    )
    assert np.diff([-1, *row["positions"], 1_000_000 - 24]).max() <= 40
    assert abs(len(row["hashes"]) / 1_000_000 - 2 / 41) < 0.001


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, "hashes", "fields")
    rows = collect_sorted_dicts(fingerprint(docs.union(docs)))
    assert rows[::2] == rows[1::2] and rows[0]["fields"] == "extra"
    assert [len(row["hashes"]) for row in rows[::2]] == [
        int(bool(text and text.strip())) for text in EDGE_CASE_TEXTS
    ]
    assert find_copied_passages(fingerprint(docs.limit(0))).count() == 0


def test_jaccard_similarity_treats_arrays_as_sets(spark):
    cases = [([1, 1, 2], [2, 3]), ([], []), ([1], []), ([1, 2], [2, 1, 1])]
    columns = [
        jaccard_similarity(*(F.lit(hashes).cast("array<long>") for hashes in pair))
        for pair in cases
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (1 / 3, 1, 0, 1)


def test_shared_hashes_are_attributed_only_to_first_document(spark):
    passage = generate_text(0, 40, "vo")
    fingerprints = fingerprint(
        documents(
            spark,
            [
                random_letters(-1, 300),
                *(f"{random_letters(i + 2, 100)} {passage}" for i in range(50)),
            ],
        )
    )
    first_occurrences, matches = {}, defaultdict(list)
    for row in collect_sorted_dicts(fingerprints):
        for hash_value, position in zip(row["hashes"], row["positions"]):
            source_id, source_position = first_occurrences.setdefault(
                hash_value, (row["doc_id"], position)
            )
            if source_id != row["doc_id"]:
                matches[row["doc_id"], source_id].append((position, source_position))
    expected = [
        (*pair, len(positions), positions[0][0], positions[-1][0], positions[0][1])
        for pair, positions in matches.items()
    ]
    assert sorted(
        collect_tuples(find_copied_passages(fingerprints.union(fingerprints)))
    ) == sorted(expected)
    assert {(doc_id, 1) for doc_id in range(2, 51)} <= matches.keys()
