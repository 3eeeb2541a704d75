"""Output table behavior under reruns and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from dinelens.operators.merges import last_write, sum_hits
from dinelens.sources import tables
from dinelens.sources.storage import (
    materialize,
    materialize_with_cleanup,
    release,
    get_checkpoint_dir,
)
from dinelens.sources.tables import Table, find_compaction_start
from tests.helpers import make_df, collect_tuples


def counts(spark, **values):
    return make_df(spark, values.items(), "key string, hits bigint")


def make_history_df(spark):
    return spark.range(5000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) as key", "id + 100 as hits"
    )


def test_interrupted_write_preserves_previous_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(counts(spark, a=1))
    interrupted_table = Table(spark, str(tmp_path))
    interrupted_table.replace(counts(spark, b=2))
    Path(interrupted_table.folders()[0], "_SUCCESS").unlink()

    table = Table(spark, str(tmp_path))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(counts(spark, c=3))
    assert collect_tuples(table.read()) == [("c", 3)]


def test_upsert_is_idempotent_per_label_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = Table(spark, str(tmp_path), lambda df: sum_hits(df, ["key"]))
    for label in ("one", "two", "two", "three", "four", "one"):
        table.upsert(counts(spark, a=1), label)
    assert collect_tuples(table.read()) == [("a", 4)]
    assert len(table.folders()) == 2


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_small_upserts_are_compacted_without_rewriting_base(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)

    def reopen_table():
        return Table(spark, str(tmp_path), lambda df: sum_hits(df, ["key"]), keys)

    table = reopen_table()
    table.replace(make_history_df(spark).union(counts(spark, a=10)))
    (base_dir,) = table.folders()
    labels = [f"batch-{i}" for i in range(5)]
    for label in labels + labels[:2]:
        table.upsert(counts(spark, a=1), label)
        assert table.folders()[0] == base_dir and len(table.folders()) <= 3

    assert reopen_table().labels() == labels and reopen_table().read().count() == 5001
    assert collect_tuples(reopen_table().lookup(counts(spark, a=0).select("key"))) == [
        ("a", 15)
    ]


def test_compaction_preserves_deletes_and_is_atomic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)

    def reopen_table():
        return Table(
            spark,
            str(tmp_path),
            lambda df: last_write(df, ["key"]),
            removed="hits is null",
        )

    def read_non_history_rows():
        return sorted(collect_tuples(reopen_table().read().where("length(key) = 1")))

    reopen_table().seed(make_history_df(spark).union(counts(spark, a=1, b=1, c=1)))
    for changes in ({"a": None}, {"b": 3, "d": 3}, {"b": 4}):
        reopen_table().upsert(counts(spark, **changes))
    assert read_non_history_rows() == [("b", 4), ("c", 1), ("d", 3)]

    _, compacted_dir, latest_dir = reopen_table().folders()
    assert compacted_dir.endswith("folded-since-1")
    for folder in (compacted_dir, latest_dir):
        Path(folder, "_SUCCESS").unlink()
    assert read_non_history_rows() == [("b", 3), ("c", 1), ("d", 3)]


def test_compaction_write_amplification_is_bounded():
    num_batches = 20_000
    sizes = [10**9]
    bytes_rewritten = 0
    for _ in range(num_batches):
        if len(sizes) > tables.COMPACT_AFTER:
            start = find_compaction_start(sizes)
            sizes[start:] = [sum(sizes[start:])]
            bytes_rewritten += sizes[-1]
        sizes.append(1)
    assert sizes[0] == 10**9 and bytes_rewritten < 10 * num_batches
    assert (
        find_compaction_start([1000, 1, 1, 100, 1]) == 1
        and find_compaction_start([8, 4, 2, 1]) == 4
    )


def test_last_write_wins_and_seed_is_preserved(spark, tmp_path):
    table = Table(spark, str(tmp_path), lambda df: last_write(df, ["key"]))
    table.seed(counts(spark, a=9, b=1))
    table.upsert(counts(spark, a=2))
    assert sorted(collect_tuples(table.seed(counts(spark, z=0)))) == [
        ("a", 9),
        ("b", 1),
    ]
    assert sorted(collect_tuples(table.read())) == [("a", 2), ("b", 1)]


def test_repeated_replace_retains_last_two_versions_of_current_run(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(counts(spark, earlier_run=0))
    table = Table(spark, str(tmp_path))
    for version in range(4):
        table.replace(counts(spark, own=version))
    stored_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert sorted(collect_tuples(stored_df)) == [
        ("earlier_run", 0),
        ("own", 2),
        ("own", 3),
    ]


def test_only_intermediate_results_are_released(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    output_df = Table(spark, str(tmp_path)).replace(counts(spark, a=1))
    materialized_df = materialize_with_cleanup(lambda: materialize(output_df))
    assert (
        len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        and materialized_df.count() == 1
    )
    release(materialized_df, output_df)
    assert set(checkpoint_dir.iterdir()) == paths_before and output_df.count() == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
