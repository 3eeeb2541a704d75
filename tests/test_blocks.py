"""Test the cross join of streamed candidates with in-memory query blocks."""

import pyarrow as pa
import pytest

from dinelens.operators import blocks
from dinelens.operators.blocks import JoinSide, streaming_block_cross_join
from tests.helpers import collect_tuples
from tests.test_skew import session_with_config


def record_search_calls(spark, num_queries, num_candidates):
    """Return the IDs in the query block and in each candidate batch for every search call."""

    def record_ids(query_block, batches):
        yield pa.record_batch(
            {
                "held": [query_block["id"].to_pylist()],
                "parts": [[batch["id"].to_pylist() for batch in batches]],
            }
        )

    query_side = JoinSide(
        spark.range(num_queries).selectExpr("id", "'extra' as turn"),
        "id",
        8 * num_queries,
    )
    candidate_side = JoinSide(spark.range(num_candidates), "id", 8 * num_candidates)
    return collect_tuples(
        streaming_block_cross_join(
            query_side,
            candidate_side,
            record_ids,
            "held array<long>, parts array<array<long>>",
        )
    )


def test_each_pair_is_joined_once_in_bounded_sorted_batches(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 160)
    calls = record_search_calls(
        session_with_config(spark, execution_arrow_maxRecordsPerBatch=7), 100, 1000
    )

    pairs = [
        (query, candidate)
        for query_ids, batches in calls
        for query in query_ids
        for batch in batches
        for candidate in batch
    ]
    assert len(pairs) == len(set(pairs)) == 100 * 1000
    for query_ids, batches in calls:
        candidate_ids = [key for batch in batches for key in batch]
        assert (
            candidate_ids == sorted(candidate_ids)
            and len(query_ids) < 50
            and max(map(len, batches)) < 10 + 7
        )
    assert any(len(batches) > 1 for _, batches in calls)


@pytest.mark.parametrize("queries, candidates", [(0, 5), (5, 0), (0, 0)])
def test_search_is_skipped_when_either_side_is_empty(spark, queries, candidates):
    assert record_search_calls(spark, queries, candidates) == []
