"""Test shuffle-free aggregation and bucket pruning on bucketed tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dinelens import Settings
from dinelens.operators.merges import sum_hits
from dinelens.operators.ratings import USERS, mean_center
from dinelens.operators.similarity import compute_deviations
from dinelens.operators.skew import filter_by_ids
from dinelens.plans import ratings, ratings_sql, streams
from dinelens.plans.run import Run
from dinelens.sources import buckets
from dinelens.sources.storage import materialize
from dinelens.sources.tables import Table
from tests.helpers import assert_tables_equal, make_df, run_sql, collect_tuples
from tests.test_restarts import write_input_file
from tests.test_skew import get_final_plan, session_with_config


def corrupt_other_buckets(spark, folder, key):
    """Corrupt the files that cannot contain ``key`` so that reading them fails; return the fraction corrupted.

    Bucket 0 is left intact because Spark infers the schema from its footer.
    """
    ((key_hash,),) = collect_tuples(spark.sql(f"select hash({key!r}) as hashed"))
    files = list(Path(folder).glob("*/part-*"))
    num_corrupted = 0
    for file in files:
        num_buckets, bucket_id = map(
            int,
            re.search(
                r"x(\d+)-.*_(\d+)\.c\d+", f"{file.parent.name}/{file.name}"
            ).groups(),
        )
        if bucket_id not in (0, key_hash % num_buckets):
            file.write_bytes(b"damaged by the test")
            num_corrupted += 1
    return num_corrupted / len(files)


def test_new_session_groups_and_centers_stored_matrix_by_user_without_shuffle(
    spark, test_data, tmp_path
):
    folder = str(test_data / "sf0.01")
    output = f"{tmp_path}/it's 100% done"
    ratings.prepare_ratings(spark, folder, Settings(output_dir=output))
    new_session = session_with_config(spark, autoBroadcastJoinThreshold=-1)
    matrix = Run(
        new_session, folder, Settings(matrix_table=f"{output}/rating_matrix")
    ).matrix

    for by_user in (
        matrix.groupBy("user_id").avg("stars"),
        mean_center(matrix, USERS),
        compute_deviations(matrix, USERS),
    ):
        assert "Exchange" not in get_final_plan(by_user)
    assert_tables_equal(
        mean_center(matrix, USERS).toArrow(),
        run_sql(folder, ratings_sql.USER_CENTERED_RATINGS),
    )
    rows_per_file = [
        collect_tuples(pq.read_table(file))
        for file in Path(output).glob("rating_matrix/*/part-*")
    ]
    assert len(rows_per_file) == buckets.MIN_BUCKETS and all(
        rows == sorted(rows) for rows in rows_per_file
    )
    assert new_session.catalog.listTables() == []


def test_lookup_prunes_buckets_across_commits_with_different_bucket_counts(
    spark, tmp_path, monkeypatch
):
    def open_counts():
        return Table(
            spark, str(tmp_path), lambda df: sum_hits(df, ["key"]), keys=("key",)
        )

    monkeypatch.setattr(buckets, "BUCKET_BYTES", 500)
    table = open_counts()
    table.replace(spark.range(3000).selectExpr("string(id) as key", "1L as hits"))
    table.upsert(spark.range(100).selectExpr("string(id) as key", "10L as hits"))
    table.upsert(spark.range(0).selectExpr("string(id) as key", "100L as hits"))
    assert [Path(folder).name for folder in table.folders()][:2] == [
        "00000000x64-full",
        "00000001x8-upsert",
    ]
    assert table.lookup(table.read().select("key")).count() == 3000

    assert corrupt_other_buckets(spark, tmp_path, "42") > 0.9
    assert collect_tuples(
        open_counts().lookup(make_df(spark, [(42,), (42,)], "key bigint"))
    ) == [("42", 11)]
    assert collect_tuples(open_counts().lookup(make_df(spark, [], "key string"))) == []
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER"):
        open_counts().read().collect()


def test_id_filter_prunes_bucket_files(spark):
    bucketed_df = materialize(
        spark.range(1000).selectExpr("nullif(id, 0) as key"), bucket_by=("key",)
    )
    filtered_df = filter_by_ids(
        bucketed_df, make_df(spark, [(7,)], "listed bigint"), "key"
    )
    assert [row.key for row in filtered_df.collect()] == [7]
    scan = (
        buckets.prune_buckets(bucketed_df, filtered_df, "key")
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    assert scan.selectedPartitions().totalNumberOfFiles() == 1


def test_skewed_bucket_is_written_by_multiple_tasks(spark):
    session = session_with_config(spark, adaptive_advisoryPartitionSizeInBytes="50k")
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )
    hot_key_df = materialize(df, bucket_by=("key",)).where("key = 0")
    assert (
        hot_key_df.count() == 30_000
        and hot_key_df.select("_metadata.file_name").distinct().count() > 2
    )


def test_support_stream_batch_skips_unrelated_buckets_and_raters(spark, tmp_path):
    input_dir = tmp_path / "inbox.parquet"
    settings = Settings(
        inputs={"reviews": str(input_dir)},
        output_dir=str(tmp_path),
        min_raters=3,
        replay_batches=1,
    )
    write_input_file(
        input_dir,
        "reviews",
        [(f"r{i}", f"u{i}", "hot", 2.0, f"2020-{i:03}", None) for i in range(400)],
        "first",
    )
    assert collect_tuples(streams.stream_business_support(spark, "", settings)) == [
        ("hot", 400, 2.0, "2020-002")
    ]

    assert corrupt_other_buckets(spark, tmp_path / "live_raters", "u9") >= 0.75
    repeat_reviews = [
        ("a", "u9", "hot", 1.0, "2019", None),
        ("b", "u9", "hot", 4.0, "2021", None),
    ]
    write_input_file(
        input_dir,
        "reviews",
        [*repeat_reviews, ("c", "u9", "new", 5.0, "2021", None)],
        "second",
    )
    updated = sorted(
        collect_tuples(streams.stream_business_support(spark, "", settings))
    )
    assert updated == [("hot", 400, 2.005, "2020-001"), ("new", 1, 5.0, None)]
