import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from dinelens.llm.backtracking import BacktrackingSplitter
from dinelens.llm.piece_model import read_piece_model
from dinelens.llm.queries import PIECE_VOCABULARY
from dinelens.llm.sentence_pieces import decode, encode, round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return read_piece_model(tokenizer_dir / PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / PIECE_VOCABULARY)
    )


def merge(word, scores):
    tokens = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, index = min(pairs)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 3), max_size=30
    ),
    st.text("abc", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(scores, word):
    splitter = BacktrackingSplitter(scores)
    for variant in (word, word.replace("c", "a"), word.replace("c", "ab")):
        assert splitter.split(variant) == merge(variant, scores)


def test_round_trip_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * n for n in range(40)),
        *(f"a{' ' * n}b{'=' * n}" for n in range(70)),
    ]
    texts += [
        "".join(rng.choices(model.pieces[259 : rng.choice([900, 32000])], k=30))
        for _ in range(500)
    ]
    texts += [
        generate_text(0, 100_000, "vo"),
        generate_text(1, 20_000).replace(" ", "").replace(".", ""),
        "a" * 50_001,
        " " * 20_015,
    ]
    rows = collect_sorted_dicts(round_trip(documents(spark, texts).coalesce(2), model))
    expected = library.encode([text or "" for text in texts], add_eos=True)
    assert [row["ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == library.decode(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    # Synthetic ID sequences that the encoder never produces, with invalid UTF-8 bytes and control tokens.
    rng = random.Random(4)
    piece_ids = [library.piece_to_id(piece) for piece in ("▁", "▁▁", "▁a", "b")]
    ids = [0, 1, 2, *piece_ids, *(3 + byte for byte in b" a\xc3\xa9\xe2\x96\x81\xff")]
    cases_with_bytes = [rng.choices(ids, k=rng.randint(0, 6)) for _ in range(600)]
    cases_without_bytes = [
        rng.choices(ids[:7], k=rng.randint(0, 4)) for _ in range(300)
    ]
    for cases in (cases_with_bytes, cases_without_bytes):
        ids_df = spark.createDataFrame(
            list(enumerate(cases)), "doc_id long, ids array<int>"
        ).coalesce(1)
        assert [
            row["decoded"] for row in collect_sorted_dicts(decode(ids_df, model))
        ] == [library.decode(case) for case in cases]


def test_decodes_null_and_unknown_ids(spark, model, library):
    ids_df = spark.sql(
        "from values (0, null), (1, array(null, 264)), (2, array(-1, 32000)) as t(doc_id, ids) select *"
    )
    assert [row["decoded"] for row in collect_sorted_dicts(decode(ids_df, model))] == [
        "",
        "a",
        library.decode([0, 0]),
    ]


def test_handles_bos_eos_duplicates_empty_input_and_column_name_collisions(
    spark, model, library
):
    docs_df = documents(spark, [None, "", "two words"], "ids", "fields")
    rows = collect_sorted_dicts(
        encode(docs_df.union(docs_df).coalesce(1), model, begin=True)
    )
    assert [row["ids"] for row in rows] == [[1, 2]] * 4 + [
        [1, *library.encode("two words"), 2]
    ] * 2
    assert round_trip(docs_df.limit(0), model).count() == 0


def test_rejects_model_with_normalization(tokenizer_dir, tmp_path):
    # Patch the real model so that it collapses repeated whitespace.
    patched_bytes = (
        (tokenizer_dir / PIECE_VOCABULARY)
        .read_bytes()
        .replace(b"identity\x12\x00\x18\x01 \x00", b"identity\x12\x00\x18\x01 \x01")
    )
    (tmp_path / "altered.model").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="squeezes spaces"):
        read_piece_model(tmp_path / "altered.model")
