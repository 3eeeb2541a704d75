import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dinelens.llm.packing import assemble_sequences, pack_pieces
from dinelens.llm.packing_plan import enumerate_patterns, plan_packing, solve_repeats
from dinelens.llm.queries import BYTE_VOCABULARY
from dinelens.llm.tokens import tokenize_into_pieces
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def check_packing_utilization(packed, window):
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows; return the utilization."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id]) <= window - length
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sum(map(sum, sequences.values())) / (len(sequences) * window)


def test_enumerates_all_patterns_up_to_max_depth():
    combinations = (
        sizes
        for depth in (1, 2, 3)
        for sizes in combinations_with_replacement(range(12, 0, -1), depth)
    )
    assert sorted(enumerate_patterns(list(range(1, 13)), 12, 3, 0)) == sorted(
        sizes for sizes in combinations if sum(sizes) == 12
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 7, 100, 10**9]), min_size=1, max_size=20),
    st.integers(1, 4),
)
def test_plan_packs_each_item_exactly_once(counts, depth):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts]), depth).items():
        assert sum(pattern) <= len(counts)
        for size in pattern:
            packed_counts[size] += repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_solve_repeats_finds_least_squares_optimum():
    histogram = np.array([0, *np.random.default_rng(5).integers(0, 1000, 32)])
    patterns = list(enumerate_patterns(list(range(1, 33)), 32, 3, 0))
    repeats = solve_repeats(patterns, histogram)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=33) for pattern in patterns]
    )
    gradient = pattern_matrix @ (
        np.linspace(0, 1, 33) ** 2 * (repeats @ pattern_matrix - histogram)
    )
    assert (
        (repeats >= 0).all()
        and (gradient > -1e-5).all()
        and np.allclose(gradient[repeats > 0], 0, atol=1e-5)
    )


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert plan_packing(histogram) == {(4, 3, 3): 600}
    assert plan_packing(histogram, depth=1).total() == 700


@pytest.mark.parametrize("window", [2048, 1001])
def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark, window):
    rng = random.Random(6)
    lengths = (
        [333] * 700
        + [window] * 50
        + [min(window, 1 + int(rng.lognormvariate(6, 1))) for _ in range(1400)]
    )
    pieces_df = make_df(spark, enumerate(lengths), "id bigint, length bigint")
    packed = pack_pieces(pieces_df, window).toArrow()
    assert sorted(collect_tuples(packed, "id", "length")) == list(enumerate(lengths))
    assert check_packing_utilization(packed, window) > 0.97
    assert_rows_equal(
        collect_tuples(pack_pieces(pieces_df.repartition(3), window)),
        collect_tuples(packed),
    )


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, tokenizer_dir, vocabulary):
    rng = random.Random(7)
    fragments = [*"ab é.,'s\n\t1日\u00a0\u2003\x1c\x85", "  ", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000, "vo"),
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / vocabulary))
    path = tokenizer_dir / vocabulary
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = ((start, ids[start : start + 32]) for start in range(0, len(ids), 32))
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    docs_df = documents(spark, texts, "ids", "length").coalesce(2)
    assert (
        sorted(collect_tuples(tokenize_into_pieces(docs_df, path, end_id=1, window=32)))
        == expected
    )


def test_sequences_contain_pieces_followed_by_padding(spark):
    lengths = [8, 5, 3, 6, 1]
    rows = [
        (i, length, np.full(length, i, "<u4").tobytes())
        for i, length in enumerate(lengths)
    ]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, length long, ids binary"), 8
    )
    assert assemble_sequences(packed_df.limit(0), 99, 8).count() == 0
    sequences = collect_tuples(
        assemble_sequences(packed_df, 99, 8), "ids", "doc_ids", "lengths"
    )
    assert (
        sorted(doc_id for _, doc_ids, _ in sequences for doc_id in doc_ids)
        == [0, 1, 2, 3, 4]
        and len(sequences) == 3
    )
    for ids, doc_ids, sizes in sequences:
        parts = np.split(np.frombuffer(ids, "<u4"), list(accumulate(sizes)))
        assert [part.tolist() for part in parts] == [
            *([doc_id] * lengths[doc_id] for doc_id in doc_ids),
            [99] * (8 - sum(sizes)),
        ]


def test_handles_edge_case_pieces_empty_input_and_column_name_collisions(spark):
    schema = "length bigint, offset string, size string, row string, position string"
    pieces_df = make_df(
        spark, [(length, "a", "b", "c", None) for length in (4, 4, 0, None)], schema
    )
    pieces_df = pieces_df.selectExpr("*", "map('a', 1) as `tags.map`")
    assert_rows_equal(
        collect_tuples(
            pack_pieces(pieces_df, 8), "length", "sequence_id", "offset", "size", "row"
        ),
        [
            (4, 0, 0, "b", "c"),
            (4, 0, 4, "b", "c"),
            (0, None, None, "b", "c"),
            (None, None, None, "b", "c"),
        ],
    )
    assert pack_pieces(pieces_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, 3)
