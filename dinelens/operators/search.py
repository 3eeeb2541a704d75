"""Exact top-k maximum inner product search over short vectors.

The candidates in each search partition (``shelf``) are sorted by norm and split into tiles.
Consecutive tiles are grouped into *spans*, and spans into levels that grow eightfold. Queries scan
the levels in order. After each tile a query updates its score threshold (``floor``), the lowest score
it would still keep, and terminates early once the largest remaining norm cannot reach that threshold
(Teflioudi, Gemulla and Mykytiuk, "LEMP", SIGMOD 2015).

Each task multiplies one span by one bounded chunk of queries and emits only the top scores per
query. This avoids shuffling all pairs and distributes a large search partition over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.numbers import round_coefficient
from dinelens.functions.tile_scan import scan_span
from dinelens.operators.ranking import with_global_row_number
from dinelens.operators.skew import join_lookup, task_count
from dinelens.sources.storage import materialize, materialize_with_metrics

TILE = 1024
SPAN = 8
CHUNK = 4096
LEVEL_GROWTH = 8

LENGTH = "sqrt(aggregate(weights, 0d, (total, w) -> total + w * w) / squares)"

# Queries with a large depth are split into smaller chunks to cap the matches held by one task.
_MATCHES_PER_TASK = 1 << 20

_TASK = ("shelf", "span", "chunk")


def get_max_candidates_per_task() -> int:
    """Return the maximum number of candidate vectors held by one task."""
    return SPAN * TILE


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, min_overlap: int = 0
) -> DataFrame:
    """Return the top ``depth`` matches scoring at least ``floor`` per query id; lower ids win ties.

    A vector is ``(features, weights, squares)``: two parallel arrays, and the square of the
    divisor that normalizes the weights.

    Each pair must be scored in only one search partition. If vectors appear in several, add an array
    column ``elsewhere`` to both inputs: pairs of rows whose arrays overlap are skipped.

    Args:
        queries: ``id``, vector, ``depth`` and ``floor``, with one row per ``shelf`` to search.
            ``reach`` is an upper bound on the query's score against a unit vector in that partition.
        candidates: ``shelf``, ``other_id`` and vector.
        min_overlap: Minimum number of features that a match must share with the query.

    Returns:
        ``(id, other_id, overlap, score)``, with scores rounded to 12 decimals.
    """
    tiles = _assign_tiles(candidates)
    level_bounds = tiles.groupBy("shelf", "level").agg(
        F.expr("max(length) as longest"),
        F.expr("min(tile) as first_tile"),
        F.expr("max(tile) as last_tile"),
    )
    levels, last_level = materialize_with_metrics(level_bounds, "nvl(max(level), 0)")
    can_meet_threshold = round_coefficient("reach * longest * (1 + 1e-12)") >= F.col(
        "floor"
    )

    top_matches = None
    for level in range(last_level + 1):
        bounds = levels.where(f"level = {level}")
        active_queries = (
            queries
            if top_matches is None
            else _raise_score_thresholds(queries, top_matches)
        )
        probes, num_probes = materialize_with_metrics(
            join_lookup(active_queries, bounds, ["shelf"]).where(can_meet_threshold),
            "count(*)",
        )
        if top_matches is not None and not num_probes:
            break
        matches = scan_tiles(probes, tiles.where(f"level = {level}"), min_overlap)
        top_matches = materialize(
            keep_top_matches(
                matches if top_matches is None else matches.unionByName(top_matches)
            )
        )
        queries = probes.select(*queries.columns)
    return top_matches.drop("depth")


def split_into_equal_tiles(candidates: DataFrame, order: Column) -> DataFrame:
    """Sort each ``shelf`` and split it evenly, adding ``tiles`` (count), ``tile`` (index) and ``length`` (norm)."""
    numbered = with_global_row_number(candidates, ["shelf", order, "other_id"])
    partition_stats = numbered.groupBy("shelf").agg(
        F.expr("min(position) as start"), F.expr("count(*) as stocked")
    )
    return join_lookup(numbered, partition_stats, ["shelf"]).selectExpr(
        *candidates.columns,
        f"{LENGTH} as length",
        f"ceil(stocked / {TILE}) as tiles",
        "(position - start) * tiles div stocked as tile",
    )


def scan_tiles(visits: DataFrame, tiles: DataFrame, min_overlap: int) -> DataFrame:
    """Score materialized queries against tiles ``first_tile`` to ``last_tile`` of their search partition.

    Returns each query's top matches in each span as ``(id, other_id, depth, overlap, score)``.
    """
    num_tasks = task_count(visits.sparkSession)
    vector_cols = [
        name
        for name in ("features", "weights", "squares", "elsewhere")
        if name in tiles.columns
    ]
    query_spans = visits.selectExpr(
        "shelf",
        f"explode(sequence(first_tile div {SPAN}, last_tile div {SPAN})) as span",
        *(
            "id",
            "first_tile",
            "last_tile",
            "reach",
            "bigint(depth) as depth",
            "floor",
            *vector_cols,
        ),
    )
    num_chunks_sql = f"greatest(count(*) / {CHUNK}, sum(least(depth, {get_max_candidates_per_task()})) / {_MATCHES_PER_TASK})"
    chunk_counts = query_spans.groupBy("shelf", "span").agg(
        F.expr(f"ceil({num_chunks_sql}) as chunks")
    )
    queries = join_lookup(query_spans, chunk_counts, ["shelf", "span"]).selectExpr(
        "*", "pmod(xxhash64(id), chunks) as chunk"
    )
    candidates = (
        join_lookup(
            tiles.selectExpr("*", f"tile div {SPAN} as span"),
            chunk_counts,
            ["shelf", "span"],
        )
        .repartition(num_tasks, "other_id")
        .selectExpr("*", "explode(sequence(0L, chunks - 1)) as chunk")
        .select(*_TASK, "other_id", "tile", "length", *vector_cols)
    )
    schema = (
        StructType([queries.schema["id"], candidates.schema["other_id"]])
        .add("depth", "long")
        .add("overlap", "long")
        .add("score", "double")
    )
    # Compute cost grows faster than data size, so AQE must not coalesce these partitions.
    left, right = (
        df.repartition(num_tasks, *_TASK).groupBy(*_TASK)
        for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(
        lambda chunk, span: scan_span(chunk, span, min_overlap), schema
    )


def keep_top_matches(matches: DataFrame) -> DataFrame:
    """Keep the top ``depth`` matches per query. The input must not contain duplicate pairs."""
    window = Window.partitionBy("id").orderBy(F.desc("score"), "other_id")
    return (
        matches.withColumn("rank", F.row_number().over(window))
        .where("rank <= depth")
        .drop("rank")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    with_norms = candidates.selectExpr("*", f"{LENGTH} as length")
    numbered = with_global_row_number(
        with_norms, ["shelf", F.desc("length"), "other_id"]
    )
    offsets = numbered.groupBy("shelf").agg(F.expr("min(position) as start"))
    return (
        join_lookup(numbered, offsets, ["shelf"])
        .selectExpr(*with_norms.columns, f"(position - start) div {TILE} as tile")
        .selectExpr("*", f"ceil(log({LEVEL_GROWTH}, tile div {SPAN} + 1)) as level")
    )


def _raise_score_thresholds(queries: DataFrame, top_matches: DataFrame) -> DataFrame:
    kth_scores = top_matches.groupBy("id").agg(
        F.expr("if(count(*) = max(depth), min(score), null) as worst")
    )
    joined = join_lookup(queries, kth_scores, ["id"], "left")
    return joined.withColumn("floor", F.expr("greatest(floor, worst)")).drop("worst")
