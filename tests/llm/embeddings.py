"""Synthetic test embeddings as ``(vec_id, embedding, label)`` rows."""

import math

import numpy as np
import pyarrow as pa

_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embedding_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def embeddings(spark, rows, *extra_columns):
    """Build an embeddings DataFrame, adding extra string columns to test name collisions."""
    return spark.createDataFrame(make_embedding_table(rows)).selectExpr(
        "*", *(f"'extra' as {name}" for name in extra_columns)
    )


def make_clustered_embeddings(
    count, length=12, clusters=6, labels=4, spread=0.3, seed=0
):
    """Generate vectors around random centroids, with labels independent of the clusters."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, length))
    points = (
        centroids[np.arange(count) % clusters] + rng.normal(0, spread, (count, length))
    ) / length**0.5
    return list(
        zip(
            range(count),
            points.astype(np.float32).tolist(),
            rng.integers(0, labels, count).tolist(),
        )
    )


def make_edge_case_embeddings():
    """Generate typical vectors mixed with duplicates, degenerate vectors, extreme values and mismatched dimensions."""
    typical = [
        vector for _, vector, _ in make_clustered_embeddings(40, length=3, clusters=2)
    ]
    degenerate = [
        None,
        [],
        [0.0] * 3,
        [0.5, None, 0.5],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    extreme = [
        [2.0**-140] * 3,
        [2.0**15, -1.0, 2.0**-60],
        [1.0],
        [0.75],
        [0.5],
        [0.25] * 5000,
        [0.125] * 5000,
    ]
    vectors = [*degenerate * 3, *typical, *[typical[0]] * 30, *extreme]
    return [
        (i - 20, vector, None if i == 25 else i % 2) for i, vector in enumerate(vectors)
    ]


def is_valid_vector(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )
