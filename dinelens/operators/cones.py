"""Exact maximum inner product search over dense vectors, with angular pruning.

Candidates are clustered by direction into *cones*. Each query first probes the cone nearest to it by
angle. Its lowest top-k score there becomes a lower bound that prunes every cone whose angle is too
large, or whose norms are too small, to score higher (Ram and Gray, KDD 2012).

In high dimensions a query may still need to search most cones, so it is not replicated to each one.
Instead, cones are streamed against blocks of queries and pruned within the task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.cone_scan import Cones, scan_cones
from dinelens.functions.literals import array_literal
from dinelens.operators.blocks import (
    BLOCK_BYTES,
    HELD_BLOCKS,
    JoinSide,
    streaming_block_cross_join,
)
from dinelens.operators.search import LENGTH, find_top_matches, keep_top_matches
from dinelens.sources.storage import materialize

CONE_SIZE = 512
MAX_CONES = 4096

_QUERIES_AT_ONCE = 512

# Approximate task memory for one id and its associated numeric fields.
_ROW_BYTES = 48


def find_top_dense_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the top ``depth`` matches per query as ``(id, other_id, score)``.

    ``queries`` has columns ``(id, weights, depth)`` and ``candidates`` has ``(other_id, weights)``.
    """
    queries, candidates = (
        side.selectExpr("*", "sequence(1, size(weights)) as features", "1d as squares")
        for side in (queries, candidates)
    )
    queries = queries.selectExpr("*", "double('-infinity') as floor")
    num_cones = min(candidates.count() // CONE_SIZE, MAX_CONES)
    if num_cones < 2:
        probes = queries.selectExpr("*", "0 as shelf", f"{LENGTH} as reach")
        return find_top_matches(probes, candidates.selectExpr("*", "0 as shelf")).drop(
            "overlap"
        )

    queries = materialize(queries)
    clustered, cones = _cluster_candidates(candidates, num_cones)
    initial_matches = find_top_matches(_probe_nearest_cone(queries, cones), clustered)
    lower_bounds = initial_matches.groupBy("id").agg(
        F.expr("count(*) as found"), F.expr("min(score) as worst")
    )
    bounded_queries = queries.join(lower_bounds, "id", "left").selectExpr(
        "xxhash64(id) as key",
        "id",
        "weights",
        "depth",
        "if(found = depth, worst, floor) as floor",
    )
    candidate_vectors = clustered.selectExpr(
        "bigint(shelf) as shelf", "other_id", "weights"
    )
    # Parallelize over queries rather than candidates, since each candidate partition emits full top-k lists.
    min_query_bytes = (
        (queries.sparkSession.sparkContext.defaultParallelism - 1)
        * HELD_BLOCKS
        * BLOCK_BYTES
    )
    matches = streaming_block_cross_join(
        JoinSide(
            bounded_queries,
            "key",
            max(_estimate_size_bytes(queries, "depth + 1"), min_query_bytes),
        ),
        JoinSide(
            candidate_vectors, "shelf", _estimate_size_bytes(candidate_vectors, "1")
        ),
        partial(scan_cones, cones=cones),
        StructType(
            [
                bounded_queries.schema["id"],
                candidate_vectors.schema["other_id"],
                bounded_queries.schema["depth"],
            ]
        )
        .add("score", "double")
        .toNullable(),
    )
    return keep_top_matches(matches).select("id", "other_id", "score")


def _estimate_size_bytes(vectors: DataFrame, ids_per_row: str) -> int:
    return vectors.selectExpr(
        f"nvl(sum(8L * size(weights) + {_ROW_BYTES}L * ({ids_per_row})), 0)"
    ).first()[0]


def _cluster_candidates(candidates: DataFrame, count: int) -> tuple[DataFrame, Cones]:
    """Cluster candidates by direction. Return them with their cluster id in ``shelf``, along with the cones."""
    with_norms = candidates.selectExpr("*", f"greatest({LENGTH}, 1e-300) as norm")
    normalized = with_norms.selectExpr("*", "transform(weights, w -> w / norm) as unit")
    points = normalized.withColumn("point", array_to_vector("unit"))
    model = KMeans(
        k=count, maxIter=10, seed=0, featuresCol="point", predictionCol="shelf"
    ).fit(points)
    centers = np.array(model.clusterCenters())
    axes = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    cluster_axis = F.get(array_literal(axes.tolist(), "array<double>"), "shelf")
    assignments = model.transform(points).withColumn("axis", cluster_axis)
    cosine_sql = (
        "aggregate(zip_with(unit, axis, (a, b) -> a * b), 0d, (total, p) -> total + p)"
    )
    clustered = materialize(
        assignments.selectExpr(*with_norms.columns, "shelf", f"{cosine_sql} as cosine")
    )
    summary = clustered.groupBy("shelf").agg(F.min("cosine")).toArrow()
    cluster_ids, min_cosines = (column.to_numpy() for column in summary.columns)
    # Add a tolerance for the rounding error of recovering an angle from its cosine.
    half_angles = np.arccos(min_cosines.clip(-1, 1)) + 1e-6
    return clustered.drop("cosine", "norm"), Cones(
        cluster_ids, axes[cluster_ids], half_angles
    )


def _probe_nearest_cone(queries: DataFrame, cones: Cones) -> DataFrame:
    """Add each query's nearest cone id as ``shelf`` and its pruning bound for that cone as ``reach``."""
    batch_size = _QUERIES_AT_ONCE

    def build_probes(vectors: np.ndarray) -> pa.Array:
        angles = cones.angles(vectors)
        nearest = angles.round(6).argmin(axis=1)
        bounds = cones.reach(vectors, angles)[np.arange(len(vectors)), nearest]
        probes = pa.StructArray.from_arrays(
            [cones.shelves[nearest], bounds], ["shelf", "reach"]
        )
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1), probes)

    @F.arrow_udf("array<struct<shelf: int, reach: double>>")
    def find_nearest_cone(weights: pa.Array) -> pa.Array:
        vectors = weights.flatten().to_numpy().reshape(len(weights), -1)
        return pa.concat_arrays(
            [
                build_probes(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    return queries.select("*", F.inline(find_nearest_cone("weights")))
