"""Iterative graph algorithms: k-core of the rating graph and connected components of the neighbor graph.

Both algorithms combine shuffles with as much task-local work as possible on a bounded block of
rows. This saves iterations whenever updates propagate within a single block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.components import connected_components
from dinelens.operators.ratings import BUSINESSES, RATING_KEYS, USERS, stack_axes
from dinelens.operators.skew import join_lookup, task_count
from dinelens.sources.storage import (
    is_broadcastable,
    materialize,
    materialize_with_metrics,
    release,
)

BLOCK_ROWS = 1_000_000

# Partition by user, salting with the business id when a user has enough ratings to cause skew.
_PEEL_KEY = "xxhash64(user_id, if(businesses > 1000, business_id, null))"


def compute_rating_core(
    latest: DataFrame, min_raters: int, min_businesses: int
) -> DataFrame:
    """Return the k-core: the largest subset of the ratings that satisfies both support thresholds.

    Each rating is joined to the degrees of its user and business. A task drops ratings below either threshold,
    decrements the degrees, and repeats. Task-local degrees are never underestimates, so only ratings
    outside the core are dropped. Iteration continues until no degree is below its threshold.

    Each iteration shuffles all ratings, however few it drops. Once the low-degree ids are few enough to
    broadcast, the remaining removals are therefore propagated without shuffling the ratings.
    """

    def prune_block(block: pd.DataFrame) -> pd.DataFrame:
        user_codes, business_codes = (
            pd.factorize(block[key])[0] for key in ("user_id", "business_id")
        )
        user_slack, business_slack = np.zeros((2, len(block)), dtype=np.int64)
        user_slack[user_codes] = block["businesses"] - min_businesses
        business_slack[business_codes] = block["raters"] - min_raters
        active_idx = np.arange(len(block))
        while (
            drop_mask := (user_slack[user_codes[active_idx]] < 0)
            | (business_slack[business_codes[active_idx]] < 0)
        ).any():
            np.subtract.at(user_slack, user_codes[active_idx[drop_mask]], 1)
            np.subtract.at(business_slack, business_codes[active_idx[drop_mask]], 1)
            active_idx = active_idx[~drop_mask]
        return block.iloc[active_idx]

    min_degree_sql = f"if(axis = '{USERS.name}', {min_businesses}, {min_raters})"
    ratings = materialize(latest.select(*RATING_KEYS, "stars"))
    has_pruned = False
    while True:
        degrees = (
            stack_axes(ratings)
            .groupBy("axis", "id")
            .count()
            .selectExpr("*", f"count - {min_degree_sql} as slack")
        )
        counts, rating_count, low_degree_count = materialize_with_metrics(
            degrees, "nvl(sum(count), 0) div 2", "count_if(slack < 0)"
        )
        if not low_degree_count:
            release(counts)
            return ratings
        removed_ids = (
            materialize(counts.where("slack < 0").select("axis", "id"))
            if has_pruned
            else None
        )
        if has_pruned and is_broadcastable(removed_ids):
            removed_ids, converged = _propagate_removals(
                ratings, counts, removed_ids, low_degree_count
            )
            ratings = _supersede(
                ratings,
                _flag_removed_ratings(ratings, removed_ids)
                .where("not lost")
                .drop("lost"),
            )
        else:
            business_degrees, user_degrees = (
                counts.where(f"axis = '{axis.name}'") for axis in (BUSINESSES, USERS)
            )
            with_degrees = join_lookup(
                ratings,
                business_degrees.selectExpr("id as business_id", "count as raters"),
                ["business_id"],
            )
            with_degrees = join_lookup(
                with_degrees,
                user_degrees.selectExpr("id as user_id", "count as businesses"),
                ["user_id"],
            )
            ratings = _supersede(
                ratings,
                _map_blocks(with_degrees, rating_count, _PEEL_KEY, prune_block).select(
                    *ratings.columns
                ),
            )
            has_pruned, converged = True, False
        release(counts, *([] if removed_ids is None else [removed_ids]))
        if converged:
            return ratings


def find_mutual_edges(neighbors: DataFrame) -> DataFrame:
    """Return the ``(high, low)`` id pairs that are mutual neighbors."""
    pairs = neighbors.selectExpr(
        "greatest(id, other_id) as high", "least(id, other_id) as low"
    )
    return pairs.groupBy("high", "low").count().where("count = 2").drop("count")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``id`` with its ``component`` (the lowest id in it) and the component size, ``members``.

    ``edges`` has columns ``(high, low)``. Each block of edges is first reduced to star graphs within its task,
    which leaves fewer edges and shorter paths for ``connected_components``.
    """

    def reduce_to_star_graphs(block: pd.DataFrame) -> pd.DataFrame:
        codes, node_ids = pd.factorize(
            pd.concat([block["high"], block["low"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        non_root_mask = root != np.arange(len(node_ids))
        return pd.DataFrame(
            {"high": node_ids[non_root_mask], "low": node_ids[root[non_root_mask]]}
        )

    edges = materialize(edges)
    roots = connected_components(
        _map_blocks(edges, edges.count(), "high", reduce_to_star_graphs)
    ).toDF("id", "component")
    release(edges)

    labeled = nodes.join(roots, "id", "left").selectExpr(
        "id", "nvl(component, id) as component"
    )
    with_sizes = join_lookup(
        labeled, roots.groupBy("component").count(), ["component"], "left"
    )
    return with_sizes.selectExpr("id", "component", "nvl(count, 0) + 1 as members")


def _propagate_removals(
    ratings: DataFrame, counts: DataFrame, removed_ids: DataFrame, size: int
) -> tuple[DataFrame, bool]:
    """Cascade removals to ids that fall below their threshold, while ``removed_ids`` remains broadcastable.

    ``size`` is the row count of ``removed_ids``. Returns the expanded ids and whether the cascade converged.
    Only the counts of removed ratings are shuffled.
    """
    while is_broadcastable(removed_ids):
        removed_ratings = stack_axes(
            _flag_removed_ratings(ratings, removed_ids).where("lost")
        )
        removal_counts = materialize(
            removed_ratings.groupBy("axis", "id").agg(F.expr("count(*) as loss"))
        )
        below_threshold = join_lookup(counts, removal_counts, ["axis", "id"]).where(
            "loss > slack"
        )
        previous_ids, previous_size = removed_ids, size
        removed_ids, size = materialize_with_metrics(
            below_threshold.select("axis", "id"), "count(*)"
        )
        release(previous_ids, removal_counts)
        if size == previous_size:
            return removed_ids, True
    return removed_ids, False


def _flag_removed_ratings(ratings: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Add a ``lost`` flag that is true when the rating's user or business is in ``removed_ids``."""
    flagged = ratings
    for axis in (USERS, BUSINESSES):
        ids = removed_ids.where(f"axis = '{axis.name}'").selectExpr(
            f"id as {axis.id}", f"true as thin_{axis.name}"
        )
        flagged = join_lookup(flagged, ids, [axis.id], "left")
    return flagged.selectExpr(
        *ratings.columns, "coalesce(thin_user, thin_business, false) as lost"
    )


def _supersede(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize an iteration and release the previous one, so that at most two are stored at once."""
    materialized = materialize(rows)
    release(previous)
    return materialized


def _map_blocks(
    rows: DataFrame,
    size: int,
    key: str,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Repartition ``size`` rows by ``key`` across all tasks and apply ``transform`` to blocks of bounded size."""
    block_rows = BLOCK_ROWS

    def transform_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * block_rows:
                yield transform(pd.concat(buffer, ignore_index=True))
                buffer = []
        if buffer:
            yield transform(pd.concat(buffer, ignore_index=True))

    num_partitions = max(task_count(rows.sparkSession), size // block_rows + 1)
    partitioned = rows.repartition(num_partitions, F.expr(key)).sortWithinPartitions(
        F.expr(key)
    )
    return partitioned.mapInPandas(transform_partition, rows.schema)
