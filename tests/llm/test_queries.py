"""Validate the jobs and pipeline on sample tables against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from dinelens.llm import queries, queries_sql
from dinelens.llm.__main__ import main
from dinelens.sources.storage import materialize
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    collect_tuples,
)
from tests.llm.embeddings import make_embedding_table, make_edge_case_embeddings
from tests.llm.test_packing import check_packing_utilization
from tests.llm.test_toxicity import example
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, run_sql

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "score": "string",
        "kept": "string",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def write_tables(folder, **rows):
    for name, schema in COLUMNS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, ()), schema), folder / f"{name}.parquet"
        )
    pq.write_table(
        make_embedding_table(rows.get("embeddings", ())), folder / "embeddings.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    urls = [
        None,
        "example.com/en/",
        "http://WWW.Example.com/en/",
        "ftp://a.example.com/en/?x",
        "http://a.net/fr",
        "x://com",
    ]
    pages = [
        (i, urls[i % 6], [None, "", "é" * 50, "x" * 99, "y" * 500][i % 5])
        for i in range(20)
    ]
    docs = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    vectors = [
        (10 * i, vector, label)
        for i, (_, vector, label) in enumerate(make_edge_case_embeddings())
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=docs * 2,
        pages=pages * 2,
        embeddings=vectors,
    )


def join_with_inputs(result_df, folder):
    tables = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(next(tables), "outer", validate="1:1")
        .merge(next(tables), "left")
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "url_verdicts",
        "line_quality",
        "embedding_neighbors",
        "hard_negatives",
        "infilled_documents",
    ],
)
def test_job_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_tables_equal(
        getattr(queries, name)(spark, folder).toArrow(),
        run_sql(folder, getattr(queries_sql, name.upper())),
    )


def test_archived_pages_match_reference_implementation(spark, odd):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        collect_tuples(pq.read_table(f"{odd}/pages.parquet"), "page_id", "html")
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert_rows_equal(collect_tuples(queries.archived_pages(spark, odd)), expected)


def test_cli_runs_job_on_invalid_utf8(spark, tmp_path):
    # Each text deliberately ends in an invalid UTF-8 byte.
    docs_df = spark.range(2).selectExpr(
        "id as doc_id", f"'{generate_text(0, 30)}' || string(x'ff') as text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    main(["passage_sources", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert collect_tuples(pq.read_table(tmp_path / "out"), "doc_id", "source_id") == [
        (1, 0)
    ]


def test_detects_language_of_held_out_documents(spark, sample):
    rows = join_with_inputs(queries.document_languages(spark, sample), sample)
    assert rows["held_out"].tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in rows["doc_id"]
    ]
    assert (rows["lang_pred"] == rows["lang"])[rows["held_out"]].mean() > 0.97


def test_held_out_toxic_documents_are_flagged(spark, test_data):
    folder = str(test_data / "sf0.1")
    scored = join_with_inputs(queries.toxicity_scores(spark, folder), folder)
    positive_rates = scored.query("held_out").groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_quality_resampling_retains_held_out_high_quality_documents(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    result_df = queries.resample_by_quality(
        docs_df, labels_df.where("doc_id % 2 = 0")
    ).select("doc_id", "kept")
    retention_rates = (
        join_with_inputs(result_df, sample)
        .query("doc_id % 2 == 1")
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.3


def test_digests_match_sentencepiece(spark, sample, tokenizer_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_VOCABULARY)
    )
    for row in join_with_inputs(
        queries.piece_round_trips(spark, sample), sample
    ).itertuples():
        ids = tokenizer.encode(row.text, add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_packs_each_token_exactly_once_with_high_utilization(
    spark, sample, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_VOCABULARY))
    expected = []
    for doc_id, text in collect_tuples(
        pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]), len(ids))
            for start in range(0, len(ids), 2048)
        ]
    packed = queries.packed_pieces(spark, sample).toArrow()
    assert sorted(
        collect_tuples(packed, "doc_id", "start", "ids_crc32", "doc_tokens")
    ) == sorted(expected)
    assert check_packing_utilization(packed, 2048) > 0.99


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    # Synthetic toxic texts, navigation menus and duplicates.
    clean = [generate_text(seed, 80) for seed in range(90)]
    clean[1] = generate_text(1, 60_000)
    duplicates = [clean[0], f"{clean[1]} more"]
    low_quality = [
        generate_text(seed, 80).replace(" ", " | ") for seed in range(200, 220)
    ]
    toxic = [example(seed, True, 120) for seed in range(300, 340)]
    texts = clean + duplicates + low_quality + toxic
    labels = [
        (i, int(text not in low_quality), int(text in toxic))
        for i, text in enumerate(texts)
    ]
    rows = [(i, text, "ka", "own", "columns") for i, text in enumerate(texts)]
    folder = write_tables(tmp_path, documents=rows, labels=labels)

    docs_df = queries.read_table(spark, folder, "documents")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, (112, 92, 90), strict=True):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert sorted(collect_tuples(docs_df)) == rows[:expected_count]
    packed = collect_tuples(
        packing_stage(spark, docs_df, folder),
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
    )
    assert sorted(doc_id for doc_id, start, *_ in packed if start == 0) == list(
        range(90)
    )
    assert all(len(ids) == 4 * length for _, _, length, ids, _ in packed)
    assert (
        sum(row[2] for row in packed if row[0] == 1)
        == max(row[4] for row in packed)
        > 60_000
    )


def test_pipeline_handles_unlabeled_edge_case_rows(spark, odd):
    assert sorted(collect_tuples(corpus_pipeline.run(spark, odd), "doc_id")) == [
        (i,) for i in (0, 4, 5, 6, 7, 8, 9)
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
