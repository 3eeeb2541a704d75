import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dinelens.llm import bloom, crowds, near_duplicates
from dinelens.llm.bag_minhash import Bags, compute_signatures
from dinelens.llm.batches import counts_to_offsets
from dinelens.llm.hashing import mix64
from dinelens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_links,
    near_duplicate_report,
)
from dinelens.operators.components import connected_components
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.llm.texts import documents, generate_text


def sign(weighted_sets, num_hashes):
    elements = mix64(
        np.array([element + 1 for bag in weighted_sets for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in weighted_sets for weight in bag.values()])
    return compute_signatures(
        Bags(elements, weights, counts_to_offsets(list(map(len, weighted_sets)))),
        num_hashes,
    )


def jaccard(first, second):
    return (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def count_shingles(texts):
    tokenized_texts = [text.lower().split() for text in texts]
    return [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_texts
    ]


def brute_force_clusters(texts):
    bags = count_shingles(texts)
    pairs = combinations(range(len(texts)), 2)
    return list(
        enumerate(
            find_component_roots(
                len(texts),
                [(a, b) for a, b in pairs if jaccard(bags[a], bags[b]) >= 0.8],
            )
        )
    )


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "first, second",
    [
        ({0: 1}, {0: 3}),
        ({0: 1, 1: 1, 2: 0}, {2: 5}),
        ({0: 5, 1: 2, 2: 1}, {0: 7, 1: 1, 3: 2}),
        ({0: 10**9, 1: 1}, {0: 7 * 10**8}),
        ({i: 1 + i % 7 for i in range(3000)}, {i: 1 + i % 5 for i in range(500, 3000)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    match_rates = []
    for shift in range(0, 200_000, 10_000):
        a, b = sign(
            [
                {element + shift: weight for element, weight in bag.items()}
                for bag in (first, second)
            ],
            500,
        )
        match_rates.append(np.mean(a == b))
    assert np.mean(match_rates) == pytest.approx(jaccard(first, second), abs=0.02)


def test_union_signature_is_elementwise_minimum():
    rng = random.Random(8)
    for max_weight in (1, 3, 40, 10**6):
        a, b = (
            Counter(
                {
                    rng.randrange(30): rng.randint(1, max_weight)
                    for _ in range(rng.randint(1, 20))
                }
            )
            for _ in "ab"
        )
        assert np.array_equal(np.minimum(*sign([a, b], 64)), sign([a | b], 64)[0])


@pytest.mark.parametrize("max_words, most_others", [(bloom.MAX_WORDS, 200), (1, 9000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    matched_keys = {
        key
        for (key,) in collect_tuples(
            bloom.apply_bloom_filter(spark.range(10_000), spark.range(1000), "id")
        )
    }
    assert set(range(1000)) <= matched_keys and len(matched_keys) <= 1000 + most_others
    _, unmatched_df = bloom.split_by_bloom_filter(
        spark.range(10_000), spark.range(1000), "id"
    )
    assert {key for (key,) in collect_tuples(unmatched_df)} == set(
        range(10_000)
    ) - matched_keys


def test_connected_components_with_long_paths_and_random_edges(spark):
    rng = random.Random(9)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(60, 160), rng.randrange(60, 160)) for _ in range(60)),
        (5, 5),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(160, edges))
        if node != root
    ]
    assert (
        sorted(
            collect_tuples(
                connected_components(make_df(spark, edges * 2, "a bigint, b bigint"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("small_bucket", [1, 1000])
def test_clusters_match_brute_force(spark, small_bucket):
    passage = numbered("p", 0, 100)
    texts = [
        f"{passage} {numbered(f'own{i}x', 0, 8 + 2 * i)}" for i in range(20, 0, -1)
    ]
    # Pairs with similarity of exactly 0.8, just below 0.8, and with the same shingles but different counts.
    texts += [
        numbered("e", 0, 44),
        numbered("e", 0, 54),
        numbered("u", 0, 44),
        numbered("u", 0, 55),
        "a b " * 20,
        "a b " * 40,
    ]
    texts += [numbered("chain", shift, shift + 60) for shift in (10, 0, 20, 5, 15)] + [
        texts[0],
        texts[0].upper(),
    ]
    # The last two are so similar that the first, which matches neither, shares nearly all their LSH buckets.
    texts += [numbered("h", 0, 300), numbered("h", 0, 230), numbered("h", 0, 229)]
    clusters_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(small_bucket=small_bucket)
    )
    assert sorted(collect_tuples(clusters_df)) == brute_force_clusters(texts)


@pytest.mark.parametrize("small_bucket", [1, 1000])
def test_finds_near_duplicates_when_bucket_pivot_does_not_match(spark, small_bucket):
    texts = [
        numbered(f"g{group}x", 0, n_words)
        for group in range(10)
        for n_words in (3000, 2300, 2299)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, texts),
        SimilarityConfig(bands=1, band_rows=1, small_bucket=small_bucket),
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (i, i - (i % 3 == 2)) for i in range(30)
    ]


def test_skewed_buckets_verify_few_pairs_per_document(large_spark, monkeypatch):
    original_verify = near_duplicates._verify
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    duplicate_texts = [generate_text(0, 80)] * 1000
    near_duplicate_texts = [f"{generate_text(1, 80)} tail{i}" for i in range(1000)]
    shared_passage_texts = [
        f"{generate_text(2, 80)} {numbered(f'own{i}x', 0, 12)}" for i in range(1000)
    ]
    clusters_df = near_duplicate_classes(
        documents(
            large_spark, duplicate_texts + near_duplicate_texts + shared_passage_texts
        )
    )
    assert [root for _, root in sorted(collect_tuples(clusters_df))] == [0] * 1000 + [
        1000
    ] * 1000 + list(range(2000, 3000))
    assert sum(pair_counts) < 10 * 3000


def make_near_duplicates(count, changed=(4,)):
    """Return copies of a 200-word template containing repeated words, with a few words replaced in each copy."""
    rng = random.Random(count)
    template = [f"t{i % 180}" for i in range(200)]
    changes = (rng.sample(range(200), rng.choice(changed)) for _ in range(count))
    return [
        " ".join(f"d{n}" if i in positions else word for i, word in enumerate(template))
        for n, positions in enumerate(changes)
    ]


def test_templated_documents_across_blocks_yield_exact_clusters_and_valid_links(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 12_000)
    monkeypatch.setattr(crowds, "TILE_BAGS", 25)
    texts = make_near_duplicates(250, changed=(2, 3, 3, 3, 3, 3, 4, 4))
    texts += [f"{texts[7]} tail{i}" for i in range(70)] + [texts[9]]
    report = sorted(collect_tuples(near_duplicate_report(documents(spark, texts))))
    bags = count_shingles(texts)
    assert [row[:2] for row in report] == brute_force_clusters(texts)
    cluster_sizes = Counter(row[1] for row in report)
    assert 20 < len(cluster_sizes) < 200
    for doc_id, root, n_links, partner_id, similarity in report:
        assert (n_links > 0) == (cluster_sizes[root] > 1) == (partner_id is not None)
        assert (
            not n_links
            or report[partner_id][1] == root
            and 0.8 <= similarity == jaccard(bags[doc_id], bags[partner_id])
        )


def test_templated_documents_shuffle_few_bags_per_document(spark, monkeypatch):
    original_verify = near_duplicates._verify
    original_spanning_links = crowds._spanning_links
    shuffled_bags = spark.sparkContext.accumulator(0)

    def verify_spy(pairs, *args):
        shuffled_bags.add(2 * pairs.count())
        return original_verify(pairs, *args)

    def spanning_links_spy(bags, threshold):
        shuffled_bags.add(len(bags))
        return original_spanning_links(bags, threshold)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(crowds, "_spanning_links", spanning_links_spy)
    texts = make_near_duplicates(3000)
    links = collect_tuples(
        near_duplicate_links(documents(spark, texts)), "doc_id", "partner_id"
    )
    assert shuffled_bags.value < 30 * 3000

    bags = count_shingles(texts)
    common_shingles = [
        (shingle, n)
        for shingle, count in sum(bags[:40], Counter()).items()
        if count > 2
        for n in (1, 2)
    ]
    membership = np.array(
        [[bag[shingle] >= n for shingle, n in common_shingles] for bag in bags],
        np.float32,
    )
    overlaps = membership @ membership.T
    all_links = np.argwhere(
        np.tril(5 * overlaps >= 4 * (2 * 196 - overlaps), -1)
    ).tolist()
    assert find_component_roots(3000, links) == find_component_roots(3000, all_links)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(3, 150_000)
    retained_rows = [
        (0, None),
        (3, "two words"),
        (5, "three short words"),
        (6, long_text),
        (8, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (1, ""),
        (2, " \n"),
        (3, "two words"),
        (4, "Two  words"),
        (7, f"start {long_text}"),
        (8, "same id, other text"),
    ]
    rows = [
        (doc_id, text, "a", "b", "c") for doc_id, text in duplicate_rows + retained_rows
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id bigint, text string, class_id string, node string, rank string",
    )
    assert_rows_equal(
        collect_tuples(drop_near_duplicates(docs_df)),
        [(*row, "a", "b", "c") for row in retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
