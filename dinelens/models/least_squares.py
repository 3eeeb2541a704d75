"""Skew-tolerant alternating least squares (ALS) that never needs all of an id's ratings in one task.

An id's factors solve normal equations that are sums over its ratings. A task that holds all of an
id's ratings solves them locally. The ratings of a hot id are split across tasks, and only their
partial sums are merged. Both paths produce the same factors in every iteration.

Factor tables that are too large to broadcast are not joined to every rating. Instead, the ratings are
partitioned into blocks once, and at each step a block receives one copy of the factors it needs.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinelens.operators.codes import IdEncoding
from dinelens.operators.locality import (
    assign_blocks,
    cogroup_by_block,
    compute_locality_keys,
)
from dinelens.operators.ratings import BUSINESSES, USERS
from dinelens.operators.skew import join_lookup, task_count
from dinelens.sources.storage import (
    is_broadcastable,
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    release,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target ratings per block. This also bounds the number of factor vectors a task holds.
BLOCK_RATINGS = 400_000

_IDS_PER_BATCH = 1024
_RATINGS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Objective:
    """ALS objective with ``rank`` factors per id and a ridge ``penalty`` scaled by the id's rating count.

    Without ``confidence``, the factors fit the stars (explicit feedback). With it, they fit which pairs are
    rated (implicit feedback), and rated pairs get that much extra weight (Hu, Koren and Volinsky, 2008).
    """

    rank: int
    penalty: float
    confidence: float | None = None

    def solve(self, sums: np.ndarray, everyone: np.ndarray | None) -> np.ndarray:
        """Solve the normal equations for a batch of ids and return their factors.

        ``sums`` holds each id's Gram matrix of ``[fixed-side factors, stars, 1]``. ``everyone`` is the
        Gram matrix of all fixed-side factors and is only used for implicit feedback.
        """
        gram = sums[:, :-2, :-2]
        weighted_sums = sums[:, :-2, -2:-1]
        factor_sums = sums[:, :-2, -1:]
        ridge = self.penalty * sums[:, -1:, -1:] * np.eye(self.rank)
        if self.confidence is None:
            return np.linalg.solve(gram + ridge, weighted_sums)[..., 0]
        return np.linalg.solve(
            everyone + self.confidence * gram + ridge,
            (1 + self.confidence) * factor_sums,
        )[..., 0]


def factorize(
    matrix: DataFrame,
    objective: Objective,
    iterations: int,
    seed: int,
    slice_size: int,
    encoding: IdEncoding | None = None,
) -> DataFrame:
    """Factorize a materialized rating matrix into ``(axis, id, factors)``.

    A task aggregates at most about ``slice_size`` ratings per id. If the ids are encoded, pass ``encoding``
    to seed the initial factors from the original ids, so that encoding does not change the model.
    """
    by_user, by_business = (
        _Ratings(axis.entries(matrix), slice_size) for axis in (USERS, BUSINESSES)
    )
    init_expr = (
        f"xxhash64(user_id, i, {int(seed)}) / {2.0**63}d * sqrt(3d / {objective.rank})"
    )
    users = matrix.select("user_id").distinct().selectExpr("user_id as id", "user_id")
    users = encoding.decode(users) if encoding else users
    users = materialize(
        users.selectExpr(
            "id",
            f"transform(sequence(1, {objective.rank}), i -> {init_expr}) as factors",
        )
    )
    businesses = users.limit(0)
    for _ in range(iterations):
        previous_factors = users, businesses
        businesses = _fit_side(by_business, users, objective)
        users = _fit_side(by_user, businesses, objective)
        release(*previous_factors)
    release(*by_user.steps, *by_business.steps)
    user_factors = users.selectExpr(f"'{USERS.name}' as axis", "id", "factors")
    return user_factors.union(
        businesses.selectExpr(f"'{BUSINESSES.name}'", "id", "factors")
    )


class _Ratings:
    """One side's ratings, materialized on first use in a layout chosen by the size of the other side."""

    def __init__(self, entries: DataFrame, slice_size: int) -> None:
        self._entries = entries
        self._slice_size = slice_size
        self.id_field = entries.schema["id"]
        self.steps: list[DataFrame] = []

    def map_rated(
        self,
        fixed_factors: DataFrame,
        transform: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: StructType,
    ) -> DataFrame:
        """Transform batches of ``id``, ``count``, ``stars`` and fixed-side ``factors``, in consecutive runs per id."""
        factors = fixed_factors.selectExpr("id as feature", "factors")
        arrow_schema = to_arrow_schema(schema)
        if is_broadcastable(fixed_factors):
            with_factors = join_lookup(self._by_slice, factors, ["feature"])
            return with_factors.select("id", "count", "factors", "stars").mapInArrow(
                transform, schema
            )

        def transform_block(entries: pa.Table, block_factors: pa.Table) -> pa.Table:
            factors_by_slot = block_factors.sort_by("slot")["factors"].combine_chunks()
            batches = entries.sort_by(
                [("id", "ascending"), ("slot", "ascending")]
            ).to_batches(_RATINGS_PER_BATCH)
            with_factors = (
                batch.append_column("factors", factors_by_slot.take(batch["slot"]))
                for batch in batches
            )
            return pa.Table.from_batches(transform(with_factors), arrow_schema)

        entries, block_features, num_blocks = self._by_block
        factors_by_block = join_lookup(block_features, factors, ["feature"]).drop(
            "feature"
        )
        return cogroup_by_block(entries, factors_by_block, num_blocks).applyInArrow(
            transform_block, schema
        )

    @cached_property
    def _by_slice(self) -> DataFrame:
        sliced = self._sliced(self._slice_size)
        partitioned = sliced.repartition(task_count(sliced.sparkSession), "id", "slice")
        self.steps.append(materialize(partitioned.sortWithinPartitions("id")))
        return self.steps[-1]

    @cached_property
    def _by_block(self) -> tuple[DataFrame, DataFrame, int]:
        """The entries with a block-local feature index (``slot``), each block's features, and the block count."""

        def assign_slots() -> DataFrame:
            sliced = self._sliced(min(self._slice_size, BLOCK_RATINGS)).withColumn(
                "_owner", F.hash("id")
            )
            slice_counts = materialize(
                sliced.groupBy("_owner", "slice").agg(F.expr("count(*) as _load"))
            )
            blocks, num_blocks = assign_blocks(
                slice_counts,
                compute_locality_keys(self._entries, "id", "feature"),
                BLOCK_RATINGS,
            )
            partitioned = join_lookup(
                sliced, blocks, ["_owner", "slice"]
            ).repartitionById(num_blocks, "_block")
            slot_expr = (
                "dense_rank() over (partition by _block order by feature) - 1 as slot"
            )
            return partitioned.selectExpr(
                "_block", "id", "count", "feature", "stars", slot_expr
            ).sortWithinPartitions("id")

        entries = materialize_with_cleanup(assign_slots)
        block_features, num_blocks = materialize_with_metrics(
            entries.select("_block", "feature", "slot").distinct(),
            "nvl(max(_block), 0) + 1",
        )
        self.steps += [entries, block_features]
        return entries.drop("feature"), block_features, num_blocks

    def _sliced(self, slice_size: int) -> DataFrame:
        self.steps.append(materialize(self._entries.groupBy("id").count()))
        with_counts = join_lookup(self._entries, self.steps[-1], ["id"])
        return with_counts.selectExpr(
            "*", f"pmod(xxhash64(feature), ceil(count / {slice_size})) as slice"
        )


def _fit_side(
    ratings: _Ratings, fixed_factors: DataFrame, objective: Objective
) -> DataFrame:
    """Solve for the ``factors`` of each ``id`` with the other side held fixed, and materialize the result."""
    gram_dim = objective.rank + 2
    global_gram = (
        None
        if objective.confidence is None
        else _gram_matrix(fixed_factors, objective.rank)
    )
    solve = partial(objective.solve, everyone=global_gram)
    result_fields = StructType.fromDDL("factors array<double>, sums array<double>")
    schema = StructType([ratings.id_field, *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def solve_complete_ids(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(_sums_by_id(batches), _IDS_PER_BATCH):
            ids, counts, sums = zip(*chunk)
            sums = np.stack(sums)
            is_complete = sums[:, -1, -1] == counts
            factors = [
                row if complete else None
                for row, complete in zip(solve(sums), is_complete)
            ]
            partial_sums = [
                None if complete else gram.ravel()
                for gram, complete in zip(sums, is_complete)
            ]
            yield pa.record_batch([list(ids), factors, partial_sums], arrow_schema)

    @F.arrow_udf("array<double>")
    def solve_sums(sums: pa.Array) -> pa.Array:
        return pa.array(
            list(solve(sums.flatten().to_numpy().reshape(-1, gram_dim, gram_dim)))
        )

    local_results, num_partials = materialize_with_metrics(
        ratings.map_rated(fixed_factors, solve_complete_ids, schema), "count(sums)"
    )
    if not num_partials:
        return local_results
    cell_sums = (
        local_results.selectExpr("id", "posexplode(sums) as (cell, part)")
        .groupBy("id", "cell")
        .sum("part")
    )
    merged_sums = cell_sums.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(cell, `sum(part)` as x))).x as sums")
    )
    solved = merged_sums.select("id", solve_sums("sums"), F.lit(None))
    all_factors = materialize(local_results.where("sums is null").union(solved))
    release(local_results)
    return all_factors


def _sums_by_id(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, int, np.ndarray]]:
    """For each consecutive run of an id, yield the id, its total rating ``count``, and the run's Gram matrix."""

    def iter_partial_sums() -> Iterator[tuple[tuple[object, int], np.ndarray]]:
        for batch in batches:
            ids = batch["id"]
            factors = batch["factors"].flatten().to_numpy().reshape(len(batch), -1)
            rows = np.column_stack([factors, batch["stars"], np.ones(len(batch))])
            starts = np.concatenate(
                [[0], np.flatnonzero(pc.not_equal(ids[1:], ids[:-1])) + 1]
            )
            keys = zip(
                ids.take(starts).to_pylist(), batch["count"].take(starts).to_pylist()
            )
            yield from zip(
                keys,
                (
                    rows[start:end].T @ rows[start:end]
                    for start, end in pairwise([*starts, len(rows)])
                ),
            )

    return (
        (*key, sum(map(itemgetter(1), group)))
        for key, group in groupby(iter_partial_sums(), itemgetter(0))
    )


def _gram_matrix(factors_df: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum over all ids of each factor vector's outer product with itself."""

    def compute_partition_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            batch["factors"].flatten().to_numpy().reshape(-1, rank) for batch in batches
        )
        gram = sum(
            (factors.T @ factors for factors in matrices), np.zeros((rank, rank))
        )
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    cell_sums = (
        factors_df.select("factors")
        .mapInArrow(compute_partition_gram, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    return np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), rank * rank
    ).reshape(rank, rank)
