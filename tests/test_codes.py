"""Test that jobs on a large matrix encode IDs as integers before partitioning into blocks. Reviews are synthetic."""

import json

import pytest

from dinelens.operators.codes import IdEncoding
from dinelens.operators.ratings import USERS
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import JOBS, get_reference_sql

ID_ENCODED_JOBS = [
    "top_ten_user_based",
    "all_user_based_predictions",
    "top_ten_item_based",
    "all_item_based_predictions",
    "recommender_significance",
    "tune_neighborhood",
    "all_user_neighbors",
    "approx_user_neighbors",
    "evaluate_user_based",
    "refresh_similar_businesses",
    "factor_model_ratings",
    "business_communities",
    "similar_businesses",
]


@pytest.fixture(scope="module")
def towns(tmp_path_factory):
    rows = brute_force.make_clustered_ratings(towns=2, users=60)
    reviews = [
        (f"r{i}", *row, f"2021-01-0{1 + i % 4} 12:00:00", "")
        for i, row in enumerate(rows)
    ]
    updates = (
        {"user_id": u, "business_id": b, "stars": stars % 5 + 1, "text": ""}
        for u, b, stars in rows[:2]
    )
    lines = (
        json.dumps({"review_id": f"n{i}", "date": "2022-08-01 12:00:00", **update})
        for i, update in enumerate(updates)
    )
    review_lines = [(i, "delivery.json", line) for i, line in enumerate(lines)]
    return write_tables(
        tmp_path_factory.mktemp("towns"), reviews=reviews, review_lines=review_lines
    )


def test_id_encoding_preserves_sort_order_and_round_trips(large_spark):
    ids = ["b", "B", "", "a ", "a", "10", "9", "￮", "\U0001f355"]
    matrix = make_df(
        large_spark,
        [(user, business, 1.0) for user in ids for business in ids[:2]],
        RATINGS_SCHEMA,
    )
    encoding = IdEncoding(matrix)
    pairs_df = matrix.selectExpr("*", "user_id as name", "user_id as twin")
    encoded_df = encoding.encode(pairs_df, twin=USERS)
    assert set(collect_tuples(encoded_df, "user_id", "twin", "name")) == {
        (i, i, name) for i, name in enumerate(sorted(ids), 1)
    }
    assert_rows_equal(
        collect_tuples(encoding.decode(encoded_df, twin=USERS)),
        collect_tuples(pairs_df),
    )


@pytest.mark.parametrize("name", ID_ENCODED_JOBS)
def test_string_ids_are_not_shuffled_to_blocks(
    spark, large_spark, towns, monkeypatch, name
):
    df_class = type(large_spark.range(0))
    shuffled_schemas = []
    original_repartition = df_class.repartitionById

    def spy_repartition(df, *args):
        shuffled_schemas.append(df.schema.simpleString())
        return original_repartition(df, *args)

    expected = (
        run_sql(towns, get_reference_sql(name))
        if get_reference_sql(name)
        else JOBS[name](spark, towns).toArrow()
    )
    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    assert_tables_equal(JOBS[name](large_spark, towns).toArrow(), expected)
    assert expected.num_rows and shuffled_schemas
    assert not [schema for schema in shuffled_schemas if "string" in schema]
