"""Exact similarity matching within candidate groups, without creating a row or shuffling a bag per pair.

Pages generated from one template almost all share an LSH bucket, yet very few are near-duplicates.
Each such group is split into blocks, and a task computes the overlaps between two blocks with a sparse
matrix product. It returns only a spanning forest of the edges found, which yields the same clusters.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.sparse import Tile, inner_products
from dinelens.llm.batches import enumerate_runs
from dinelens.llm.hashing import GOLDEN_RATIO_64
from dinelens.operators.skew import join_lookup, task_count

BLOCK_SHINGLES = 1 << 20
BLOCK_BAGS = 8192
TILE_BAGS = 1024

# The cost is quadratic, so even a group that fits in one block is split into several, down to _FEW_BAGS bags each.
_FEW_BLOCKS = 8
_FEW_BAGS = 128


def link_candidate_groups(members: DataFrame, overlap_share: float) -> DataFrame:
    """Return edges ``(a, b, similarity)`` that connect sufficiently overlapping clusters in each candidate group.

    ``members`` must be materialized and have one row per ``node`` with its group (``crowd``), its
    cluster (``root``) and its bag. Two bags match if their intersection is at least ``overlap_share``
    of their combined size. The blocks of a group's largest cluster are numbered last and are never
    compared with each other.
    """
    cluster_sizes = members.groupBy("crowd", "root").agg(
        F.expr("sum(size) as shingles"), F.expr("count(*) as bags")
    )
    group_totals = cluster_sizes.groupBy("crowd").agg(
        F.expr("max(struct(shingles, bags, root)) as top"),
        *(F.sum(name).alias(name) for name in ("shingles", "bags")),
    )
    block_counts = group_totals.selectExpr(
        "crowd",
        "top.root as largest",
        f"{_block_count('(shingles - top.shingles)', '(bags - top.bags)')} as mixed",
        f"{_block_count('top.shingles', 'top.bags')} as pure",
    )
    block_expr = "if(root = largest, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))"
    replicated = (
        join_lookup(members, block_counts.where("mixed > 0"), ["crowd"])
        .selectExpr("*", f"{block_expr} as block")
        .selectExpr(
            "*",
            "explode(sequence(0L, mixed - 1 + if(block < mixed, pure, 0))) as other",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, other) as low",
            "greatest(block, other) as high",
        )
    )
    pair_keys = ("crowd", "low", "high")
    schema = members.selectExpr("node as a", "node as b", "0d as similarity").schema
    # Compute cost grows faster than data size, so these partitions must not be coalesced by size.
    block_pairs = replicated.repartition(
        task_count(members.sparkSession), *pair_keys
    ).groupBy(*pair_keys)
    return block_pairs.applyInArrow(
        lambda bags: _spanning_links(bags, overlap_share), schema.toNullable()
    )


class _UnionFind:
    """Tracks which of a task's bags are known to belong to the same cluster."""

    def __init__(self, labels: np.ndarray) -> None:
        self.classes = labels.copy()

    def join(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge all clusters connected in ``adjacency``, yielding the ``(row, column)`` that caused each merge."""
        while (
            cross_edges := adjacency & (self.classes[left, None] != self.classes[right])
        ).any():
            rows = np.flatnonzero(cross_edges.any(axis=1))
            columns = np.flatnonzero(cross_edges.any(axis=0))
            edges = [
                *zip(rows, cross_edges[rows].argmax(axis=1)),
                *zip(cross_edges[:, columns].argmax(axis=0), columns),
            ]
            for row, column in edges:
                left_label = self.classes[left[row]]
                right_label = self.classes[right[column]]
                if left_label != right_label:
                    self.classes[self.classes == right_label] = left_label
                    yield row, column


def _block_count(shingles: str, bags: str) -> str:
    min_blocks = f"least({bags} / {_FEW_BAGS}, {_FEW_BLOCKS})"
    return f"ceil(greatest({shingles} / {BLOCK_SHINGLES}, {bags} / {BLOCK_BAGS}, {min_blocks}))"


def _spanning_links(bags: pa.Table, overlap_share: float) -> pa.Table:
    """Return the spanning forest edges between two blocks, or within a block that is paired with itself."""
    bags = bags.sort_by([("block", "ascending"), ("node", "ascending")])
    sizes, (low, high) = bags["size"].to_numpy(), (
        bags[name][0].as_py() for name in ("low", "high")
    )
    low_count = int((bags["block"].to_numpy() == low).sum())
    tokens = _build_shared_token_tile(bags)
    union_find = _UnionFind(
        bags["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    )

    edges = []
    for left in _tile_ranges(0, low_count):
        for right in _tile_ranges(left[0] if low == high else low_count, len(bags)):
            overlaps = inner_products(tokens.between(*left), tokens.between(*right))
            a, b = np.arange(*left), np.arange(*right)
            size_sums = sizes[a, None] + sizes[b]
            for pair in union_find.join(a, b, overlaps >= overlap_share * size_sums):
                edges.append(
                    (
                        a[pair[0]],
                        b[pair[1]],
                        int(overlaps[pair]) / (size_sums[pair] - int(overlaps[pair])),
                    )
                )
    edge_array = np.array(
        edges, [("a", np.intp), ("b", np.intp), ("similarity", float)]
    )
    return pa.table(
        {
            **{name: bags["node"].take(edge_array[name]) for name in "ab"},
            "similarity": edge_array["similarity"],
        }
    )


def _build_shared_token_tile(bags: pa.Table) -> Tile:
    """Encode bags as sets with one token per shingle occurrence, dropping tokens found in only one bag."""
    shingles, counts = (
        bags[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "counts")
    )
    shingle_indices, occurrences = enumerate_runs(counts)
    tokens = shingles.view(np.uint64)[
        shingle_indices
    ] + GOLDEN_RATIO_64 * occurrences.view(np.uint64)
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    sizes = bags["size"].to_numpy()
    mask = is_shared[codes]
    ones = np.ones(mask.sum(), np.float32 if sizes.max() < 1 << 24 else np.float64)
    return Tile(
        len(bags),
        np.repeat(np.arange(len(bags)), sizes)[mask],
        np.cumsum(is_shared)[codes[mask]],
        ones,
    )


def _tile_ranges(start: int, stop: int) -> Iterator[tuple[int, int]]:
    return pairwise([*range(start, stop, TILE_BAGS), stop])
