import math
from operator import mul

import numpy as np
import pytest

from dinelens.llm import hard_negatives
from dinelens.llm.anchor_tree import build_spanning_tree, walk
from dinelens.llm.hard_negatives import MiningConfig, mine_hard_negatives
from dinelens.operators import blocks
from tests.helpers import collect_tuples
from tests.llm.embeddings import (
    make_clustered_embeddings,
    embeddings,
    is_valid_vector,
    make_edge_case_embeddings,
)
from tests.test_skew import session_with_config


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 8)
    monkeypatch.setattr(hard_negatives, "FIRST_TILE", 3)


def brute_force_triples(anchors, rows, config=MiningConfig()):
    def quantize_valid_rows(input_rows):
        valid_rows = (
            row for row in input_rows if None not in row and is_valid_vector(row[1])
        )
        return [
            (vec_id, [math.floor(config.scale * x) for x in vector], label)
            for vec_id, vector, label in valid_rows
        ]

    triples = []
    candidates = quantize_valid_rows(rows)
    for anchor_id, anchor_vector, anchor_label in quantize_valid_rows(anchors):
        eligible = [
            row
            for row in candidates
            if row[0] != anchor_id and len(row[1]) == len(anchor_vector)
        ]
        scored = [
            (vec_id, sum(map(mul, anchor_vector, vector)), label)
            for vec_id, vector, label in eligible
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        for positive_id, positive_score, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[1] <= high
            ][: config.negatives]
            triples += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score, _) in enumerate(negatives, 1)
            ]
    return sorted(triples)


def test_spanning_tree_links_adjacent_collinear_points():
    tree = build_spanning_tree(np.array([[10], [40], [7], [15], [7], [100]]))
    assert tree.children == [[3, 2], [5], [4], [1], [], []]
    assert tree.edges == pytest.approx([10, 25, 3, 5, 0, 60], rel=1e-4)


@pytest.mark.parametrize("largest", [100, 10**6, 5 * 10**8])
def test_bounds_hold_and_scores_are_exact_under_random_pruning(largest):
    rng = np.random.default_rng(0)
    anchors, candidates = rng.integers(-largest, largest, (2, 60, 3))
    expected_scores = anchors @ candidates.T

    def select_candidates(anchor, lower, upper):
        assert (
            (lower <= expected_scores[anchor]) & (expected_scores[anchor] <= upper)
        ).all()
        return rng.random(60) < 0.5

    steps = list(walk(build_spanning_tree(anchors), candidates, select_candidates))
    assert sorted(anchor for anchor, _, _ in steps) == list(range(60))
    assert all(
        np.array_equal(scores, expected_scores[anchor, selected])
        for anchor, selected, scores in steps
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(2, 40, 0, 100, scale=4),
        MiningConfig(1, 1, 20, 30, scale=16),
    ],
)
def test_triples_match_brute_force_across_blocks_and_trees(spark, small_blocks, mining):
    rows = make_clustered_embeddings(360)
    actual = sorted(
        collect_tuples(
            mine_hard_negatives(
                embeddings(spark, rows[::5]), embeddings(spark, rows), mining
            )
        )
    )
    assert actual and actual == brute_force_triples(rows[::5], rows, mining)


def test_score_windows_and_ties_are_consistent_across_batches(spark, small_blocks):
    small_batch_spark = session_with_config(
        spark, execution_arrow_maxRecordsPerBatch=11
    )
    coarse_config = MiningConfig(scale=4)
    rows = make_clustered_embeddings(1200, length=24)
    triples_df = mine_hard_negatives(
        embeddings(small_batch_spark, rows[::100]),
        embeddings(small_batch_spark, rows),
        coarse_config,
    )
    assert (
        sorted(collect_tuples(triples_df))
        == brute_force_triples(rows[::100], rows, coarse_config)
        != []
    )


def test_bounds_prune_most_pairs_for_clustered_anchors(spark, monkeypatch):
    scored_pairs = spark.sparkContext.accumulator(0)

    def walk_spy(*args):
        for step in walk(*args):
            scored_pairs.add(len(step[1]))
            yield step

    monkeypatch.setattr(hard_negatives, "walk", walk_spy)
    monkeypatch.setattr(hard_negatives, "FIRST_TILE", 64)
    rows = make_clustered_embeddings(
        1500 * spark.sparkContext.defaultParallelism,
        length=32,
        clusters=10,
        spread=0.05,
    )
    triples_df = mine_hard_negatives(
        embeddings(spark, rows[:400]), embeddings(spark, rows)
    )
    assert sorted(
        row for row in collect_tuples(triples_df) if row[0] < 10
    ) == brute_force_triples(rows[:10], rows)
    assert 0 < scored_pairs.value < 0.3 * 400 * len(rows)


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        (2, [-100.0], 0),
        *((x, [float(x)], 1) for x in (96, 95, 50, 49, -70)),
    ]
    triples_df = mine_hard_negatives(
        embeddings(spark, rows[:1]), embeddings(spark, rows), MiningConfig(scale=1)
    )
    assert sorted(collect_tuples(triples_df)) == [
        (0, 1, 1, 95, 100, 95),
        (0, 1, 2, 50, 100, 50),
    ]


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark, small_blocks):
    rows = [*make_edge_case_embeddings(), (None, [1.0] * 3, 0)]
    ignored_rows = [(0, [9.0] * 3, 0), (1000, [2.0**100] * 3, 1)]
    df = embeddings(
        spark,
        [*rows, *rows, *ignored_rows],
        "score",
        "rank",
        "vector",
        "windows",
        "anchor_id",
    )
    assert sorted(collect_tuples(mine_hard_negatives(df, df))) == brute_force_triples(
        rows, rows
    )


def test_empty_or_single_label_input_returns_no_rows(spark):
    for df in (
        embeddings(spark, []),
        embeddings(spark, make_clustered_embeddings(20, labels=1)),
    ):
        assert collect_tuples(mine_hard_negatives(df, df)) == []
