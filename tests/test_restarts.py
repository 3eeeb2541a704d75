"""Recovery of jobs that are interrupted at a write and rerun with the same output directory."""

import importlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dinelens import Settings
from dinelens.cli import jobs
from dinelens.operators import lexicon
from dinelens.outputs import open_table
from dinelens.plans import (
    deliveries,
    deliveries_sql,
    neighbors,
    ratings,
    recommendations,
    recommendations_sql,
    streams,
    streams_sql,
)
from dinelens.sources import tables
from dinelens.sources.schemas import HOSPITAL_COLUMNS, TABLES
from tests import awkward
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.test_files import write_raw_files


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.mark.parametrize(
    "name, table, label",
    [
        ("stream_review_ingest", "live_reviews", "batch-1"),
        ("stream_latest_ratings", "live_ratings", "batch-1"),
        ("stream_business_support", "live_raters", "batch-1"),
        ("stream_business_support", "live_business_support", "batch-0"),
        ("stream_business_support", "live_business_support", "batch-1"),
        ("stream_score_new_reviews", "live_scores", "batch-1"),
        ("stream_zip_term_usage", "live_term_counts", "batch-1"),
        ("stream_weekly_term_mentions", "live_weekly_counts", "batch-1"),
        ("stream_zip_bed_usage", "live_hospital_usage", "batch-1"),
        ("refresh_zip_term_usage", "added_reviews", "refresh-0"),
        ("refresh_zip_term_usage", "zip_term_counts", "refresh-0"),
        ("merge_latest_ratings", "latest_ratings", "upsert"),
        ("merge_business_updates", "business_zips", "upsert"),
        ("merge_hospital_corrections", "corrected_reports", "upsert"),
        ("ingest_review_lines", "accepted_review_lines", "full"),
        ("community_health_report", "zip_term_scores", "full"),
    ],
)
def test_interrupted_job_produces_same_result_after_restart(
    spark, data_dir, tmp_path, monkeypatch, name, table, label
):
    original_write = tables.write_new

    def write_then_fail(df, path, **write_options):
        written_df = original_write(df, path, **write_options)
        if f"/{table}/" in path and path.endswith(label):
            raise RuntimeError("stopped by the test")
        return written_df

    job = jobs()[name]
    settings = Settings(output_dir=str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_new", write_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            job(spark, data_dir, settings)

    reference_sql = getattr(
        importlib.import_module(f"{job.__module__}_sql"), name.upper()
    )
    assert_tables_equal(
        job(spark, data_dir, settings).toArrow(), run_sql(data_dir, reference_sql)
    )


def test_directory_stream_picks_up_new_files(spark, data_dir, tmp_path):
    reports = pq.read_table(f"{data_dir}/hospital_reports.parquet")
    source_dir = tmp_path / "arriving.parquet"
    source_dir.mkdir()
    settings = Settings(
        inputs={"hospital_reports": str(source_dir)},
        output_dir=str(tmp_path),
        replay_batches=1,
    )
    for index, batch in enumerate([reports[:300], reports[300:]]):
        pq.write_table(batch, source_dir / f"part-{index}.parquet")
        usage_df = streams.stream_zip_bed_usage(spark, data_dir, settings)
    assert_tables_equal(
        usage_df.toArrow(), run_sql(data_dir, streams_sql.STREAM_ZIP_BED_USAGE)
    )


def write_input_file(folder, table_name, rows, file_name):
    """Write one file to ``folder``: Parquet if the folder name ends in ``.parquet``, otherwise raw text."""
    folder.mkdir(exist_ok=True)
    if folder.suffix == ".parquet":
        pq.write_table(
            make_arrow_table(rows, TABLES[table_name]), folder / f"{file_name}.parquet"
        )
        return
    if table_name.endswith("_lines"):
        rows = [(line_id, "rows.txt", line) for line_id, _, line in rows]
    write_raw_files(
        folder.parent / file_name,
        {table_name: [HOSPITAL_COLUMNS] * (table_name == "hospital_reports") + rows},
    )
    (folder / file_name).write_bytes(
        (folder.parent / file_name / table_name / "rows.txt").read_bytes()
    )


@pytest.mark.parametrize("inbox", ["inbox.parquet", "inbox"])
@pytest.mark.parametrize(
    "job, name",
    [
        ("stream_review_ingest", "review_lines"),
        ("stream_latest_ratings", "reviews"),
        ("stream_business_support", "reviews"),
        ("stream_score_new_reviews", "review_lines"),
        ("stream_zip_term_usage", "reviews"),
        ("stream_weekly_term_mentions", "reviews"),
        ("stream_zip_bed_usage", "hospital_reports"),
    ],
)
def test_every_stream_ingests_files_added_between_runs(
    spark, tmp_path, job, name, inbox
):
    table_rows = awkward.tables()
    input_dir = write_tables(tmp_path / "tables", **table_rows)
    midpoint = len(table_rows[name]) // 2
    settings = Settings(
        inputs={name: str(tmp_path / inbox)}, output_dir=str(tmp_path / "output")
    )
    for file_name, batch in (
        ("z-earlier", table_rows[name][:midpoint]),
        ("a-later", table_rows[name][midpoint:]),
    ):
        write_input_file(tmp_path / inbox, name, batch, file_name)
        result_df = jobs()[job](spark, input_dir, settings).drop("line_id")
    assert_tables_equal(
        result_df.toArrow(),
        run_sql(input_dir, getattr(streams_sql, job.upper())).select(result_df.columns),
    )


def test_modified_single_file_source_raises(spark, tmp_path):
    reviews = awkward.tables()["reviews"]
    settings = Settings(output_dir=str(tmp_path / "output"), replay_batches=1)
    streams.stream_latest_ratings(
        spark, write_tables(tmp_path, reviews=reviews[:9]), settings
    )
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_latest_ratings(
            spark, write_tables(tmp_path, reviews=reviews[:99]), settings
        )


@pytest.mark.parametrize("max_shipped", [lexicon.MAX_SHIPPED_TERMS, 10])
def test_weekly_stream_handles_large_lexicon_and_cleans_up_temp_data(
    spark, data_dir, tmp_path, monkeypatch, max_shipped
):
    monkeypatch.setattr(lexicon, "MAX_SHIPPED_TERMS", max_shipped)
    table_rows = awkward.tables()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table_rows["lexicon"] = [
        *table_rows["lexicon"],
        *((1000 + i, f"unused{i}") for i in range(20_000)),
    ]
    paths_before = set(checkpoint_dir.iterdir())
    result_df = streams.stream_weekly_term_mentions(
        spark, write_tables(tmp_path, **table_rows), Settings(output_dir=str(tmp_path))
    )
    assert_tables_equal(
        result_df.toArrow(), run_sql(data_dir, streams_sql.STREAM_WEEKLY_TERM_MENTIONS)
    )
    expected_lexicon_dirs = 2 * (max_shipped == 10)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == expected_lexicon_dirs


@pytest.mark.parametrize(
    "job, name",
    [
        ("merge_business_updates", "business_lines"),
        ("merge_hospital_corrections", "hospital_lines"),
    ],
)
def test_latest_raw_delivery_takes_precedence_regardless_of_file_name(
    spark, tmp_path, job, name
):
    input_dir = write_tables(tmp_path / "tables")
    for file_name, zip_code, repeats in (
        ("z.txt", "OLD", 3),
        ("a.txt", "NEW", 1),
        ("z.txt", "OLD", 3),
    ):
        line = json.dumps({"business_id": "b", "postal_code": zip_code})
        if name == "hospital_lines":
            line = f"h,week,,,,,,{zip_code},,,,50,,,25"
        if not (tmp_path / file_name).exists():
            (tmp_path / file_name).write_text("header\n" + f"{line}\n" * repeats)
        merged_df = jobs()[job](
            spark,
            input_dir,
            Settings(
                inputs={name: str(tmp_path / file_name)}, output_dir=str(tmp_path)
            ),
        )
    assert collect_tuples(
        merged_df, "zip_code" if name == "hospital_lines" else "postal_code"
    ) == [("NEW",)]


def test_downstream_job_reuses_stored_rating_matrix(spark, data_dir, tmp_path):
    for _ in range(2):
        ratings.prepare_ratings(spark, data_dir, Settings(output_dir=str(tmp_path)))
    settings = Settings(
        inputs={"reviews": None}, matrix_table=f"{tmp_path}/rating_matrix"
    )
    result_df = recommendations.recommend_user_based(spark, data_dir, settings)
    assert_tables_equal(
        result_df.toArrow(), run_sql(data_dir, recommendations_sql.RECOMMEND_USER_BASED)
    )


@pytest.mark.parametrize(
    "search, table, job, other",
    [
        (
            neighbors.all_user_neighbors,
            "user_neighbors",
            "predict_user_based",
            "predict_item_based",
        ),
        (
            neighbors.similar_businesses,
            "business_neighbors",
            "predict_item_based",
            "predict_user_based",
        ),
    ],
)
def test_downstream_job_reuses_stored_graph(
    spark, data_dir, tmp_path, monkeypatch, search, table, job, other
):
    search(spark, data_dir, Settings(output_dir=str(tmp_path)))
    monkeypatch.delattr(neighbors.NeighborSearch, "nearest")
    settings = Settings(neighbor_table=f"{tmp_path}/{table}")
    expected = run_sql(data_dir, getattr(recommendations_sql, job.upper()))
    assert_tables_equal(jobs()[job](spark, data_dir, settings).toArrow(), expected)
    with pytest.raises(ValueError, match="does not list"):
        jobs()[other](spark, data_dir, settings)


def test_deliveries_can_be_merged_incrementally_and_out_of_order(
    spark, data_dir, tmp_path
):
    table_rows = awkward.tables()
    settings = Settings(output_dir=str(tmp_path / "output"))
    for offset in (1, 0):
        delivery = {
            **table_rows,
            "business_lines": table_rows["business_lines"][offset::2],
        }
        input_dir = write_tables(tmp_path / str(offset), **delivery)
        merged_df = deliveries.merge_business_updates(spark, input_dir, settings)
    assert_tables_equal(
        merged_df.toArrow(), run_sql(data_dir, deliveries_sql.MERGE_BUSINESS_UPDATES)
    )


def test_applying_changes_produces_new_predictions(spark, test_data, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    changes_df = recommendations.recommendation_changes(
        spark, str(test_data / "sf0.01"), settings
    )
    table = open_table(spark, str(tmp_path), "refreshed_predictions")
    assert {"added", "removed", "changed"} <= {
        status for (status,) in collect_tuples(changes_df, "status")
    }
    assert_rows_equal(
        collect_tuples(table.read(), "user_id", "business_id", "prediction"),
        collect_tuples(
            changes_df.where("status != 'removed'"),
            "user_id",
            "business_id",
            "new_prediction",
        ),
    )
