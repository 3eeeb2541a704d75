"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

A negative that scores too close to the positive is often a mislabelled positive, and one far below
gives no training signal. Each positive therefore defines a score window, from which the top rows are selected.

Vectors are quantized to integers first, so scores and ties are exact. The candidates are streamed
against blocks of anchors twice, once for the positives and once for the negatives. Both searches
traverse a spanning tree of the anchors and score only the candidates whose score bounds overlap a window.
Each task builds its trees once and narrows its windows as it processes candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.llm.anchor_tree import AnchorTree, build_spanning_tree, walk
from dinelens.llm.batches import counts_to_offsets
from dinelens.llm.vectors import (
    Block,
    by_length,
    estimate_vector_bytes,
    is_valid_vector,
    deduplicate_by_id,
    group_indices_by_value,
    iter_slices,
)
from dinelens.operators.blocks import JoinSide, streaming_block_cross_join
from dinelens.operators.ranking import top_k_per_group
from dinelens.sources.storage import materialize

TREE_ANCHORS = 2048
TILE_CANDIDATES = 16384
FIRST_TILE = 256

# Scores fit in 64 bits as long as the vectors' squared norms stay below this limit.
_MAX_SQUARES = 2.0**62
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_WINDOW_BYTES, _ENTRY_BYTES = 56, 16


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Positives per anchor.
        negatives: Negatives per positive.
        low_percent: Minimum score of a negative, as a percentage of its positive's score.
        high_percent: Maximum score of a negative, as a percentage of its positive's score.
        scale: Quantization scale. Each component x becomes ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    config: MiningConfig = MiningConfig(),
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return training triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, and both scores.

    Both inputs need an integer ``vec_id``, a vector and a label. An anchor's positives are the
    highest-scoring other rows with its label. Each positive's negatives are the highest-scoring rows of
    other labels within its score window, bounds inclusive. Ties go to the smaller id. A positive with a
    negative score has an empty window, and an anchor or positive without negatives produces no rows.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its scaled norm reaches 2**31, where scores would overflow. Zero and empty vectors score 0, and
    vectors of different lengths are not compared. Rows are deduplicated by id, keeping the smallest
    vector and then label. Other columns are ignored, and an empty input produces no rows.
    """
    anchors, rows = (
        materialize(_quantize_vectors(df, config.scale, vector, label))
        for df in (anchors, rows)
    )
    top_k_bytes = config.positives * (_WINDOW_BYTES + config.negatives * _ENTRY_BYTES)
    anchor_side = JoinSide(
        anchors, "vec_id", estimate_vector_bytes(anchors, "vector", top_k_bytes)
    )
    candidate_side = JoinSide(rows, "vec_id", estimate_vector_bytes(rows, "vector"))

    unbounded_anchors = anchors.selectExpr(
        "*", f"array(struct({_LOWEST}L as low, {_HIGHEST}L as high)) as windows"
    )
    positives = _top_k_per_window(
        anchor_side._replace(rows=unbounded_anchors),
        candidate_side,
        config.positives,
        same_label=True,
    )
    windowed_anchors = anchors.join(
        _negative_score_windows(positives, config), "vec_id"
    )
    negatives = _top_k_per_window(
        anchor_side._replace(rows=windowed_anchors),
        candidate_side,
        config.negatives,
        same_label=False,
    )
    return negatives.selectExpr(
        "anchor_id",
        "window.positive_id",
        "int(rank) as rank",
        "vec_id as negative_id",
        "window.positive_score",
        "score as negative_score",
    )


class _TopCandidates:
    """Tracks the top ``depth`` candidates seen so far in each score window.

    Candidates must arrive in id order. A full top-k list then accepts only scores above its current
    minimum, so its window narrows and prunes more candidates with each tile.
    """

    def __init__(self, windows: pa.StructArray, depth: int) -> None:
        self.low, self.high = (
            windows.field(bound).to_numpy().copy() for bound in ("low", "high")
        )
        self.ids, self.scores = np.zeros((2, len(windows), depth), np.int64)
        self.sizes = np.zeros(len(windows), np.intp)
        self.depth = depth

    def overlap(
        self, windows: slice, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each ``[lower, upper]`` interval overlaps any of the given windows."""
        low, high = self.low[windows], self.high[windows]
        non_empty = low <= high
        low, high = (bound[non_empty, None].astype(float) for bound in (low, high))
        return ((upper >= low) & (lower <= high)).any(axis=0)

    def offer(self, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the candidates that score within a window into its top-k list."""
        in_window = np.flatnonzero(
            (scores >= self.low[window]) & (scores <= self.high[window])
        )
        if not len(in_window):
            return
        if len(in_window) > self.depth:
            in_window = in_window[
                scores[in_window]
                >= np.partition(scores[in_window], -self.depth)[-self.depth]
            ]
        existing = slice(self.sizes[window])
        ids = np.concatenate([self.ids[window, existing], ids[in_window]])
        scores = np.concatenate([self.scores[window, existing], scores[in_window]])
        top_k = np.argsort(-scores, kind="stable")[: self.depth]
        self.sizes[window] = len(top_k)
        self.ids[window, : len(top_k)], self.scores[window, : len(top_k)] = (
            ids[top_k],
            scores[top_k],
        )
        if len(top_k) == self.depth:
            self.low[window] = scores[top_k[-1]] + 1


def _quantize_vectors(
    rows: DataFrame, scale: int, vector: str, label: str
) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.col(label).cast("string").alias("label"),
    )
    within_norm_limit = F.expr(
        f"aggregate(vector, 0d, (total, x) -> total + x * x) * {scale**2}d < {_MAX_SQUARES}d"
    )
    valid_df = typed_df.where(
        F.col("label").isNotNull() & is_valid_vector("vector") & within_norm_limit
    )
    return deduplicate_by_id(
        valid_df.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale))
        )
    )


def _negative_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's ``windows``: per positive, the integer score range ``[low, high]`` for its negatives."""
    one_percent_sql = "cast(score as decimal(19, 0)) * 0.01"
    window_sql = f"""struct(
        bigint(ceil({one_percent_sql} * {config.low_percent})) as low,
        bigint(floor({one_percent_sql} * {config.high_percent})) as high,
        vec_id as positive_id,
        score as positive_score
    )"""
    non_empty_windows = positives.selectExpr(
        "anchor_id", f"{window_sql} as window"
    ).where("window.low <= window.high")
    return non_empty_windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("window").alias("windows")
    )


def _top_k_per_window(
    anchors: JoinSide, candidates: JoinSide, depth: int, same_label: bool
) -> DataFrame:
    """Return the top ``depth`` candidates per window as ``anchor_id``, ``window``, ``vec_id``, ``score`` and ``rank``."""
    window_type = anchors.rows.schema["windows"].dataType.elementType.simpleString()
    schema = StructType.fromDDL(
        f"anchor_id long, window {window_type}, vec_id long, score long"
    )
    matches = streaming_block_cross_join(
        anchors, candidates, partial(_search, depth, same_label), schema
    )
    return top_k_per_group(
        matches, ["anchor_id", "window"], [F.desc("score"), "vec_id"], depth
    )


def _search(
    depth: int, same_label: bool, anchors: pa.Table, parts: Iterator[pa.Table]
) -> list[pa.RecordBatch]:
    anchor_windows = anchors["windows"].combine_chunks()
    windows = anchor_windows.flatten()
    offsets = counts_to_offsets(anchor_windows.value_lengths().to_numpy())
    top_candidates = _TopCandidates(windows, depth)
    distinct_labels = pc.unique(anchors["label"])

    def encode_labels(table: pa.Table) -> np.ndarray:
        return pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()

    def search_tile(
        anchor_block: Block, tree: AnchorTree, tile: Block, labels: np.ndarray
    ) -> None:
        def should_score(
            anchor: int, lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            row = anchor_block.rows[anchor]
            eligible = ((labels == anchor_labels[row]) == same_label) & (
                tile.ids != anchor_block.ids[anchor]
            )
            return eligible & top_candidates.overlap(
                slice(*offsets[row : row + 2]), lower, upper
            )

        for anchor, selected, scores in walk(tree, tile.vectors, should_score):
            row, ids = anchor_block.rows[anchor], tile.ids[selected]
            for window in range(offsets[row], offsets[row + 1]):
                top_candidates.offer(window, ids, scores)

    anchor_labels = encode_labels(anchors)
    seen_keys = set()
    trees_by_key = {
        key: _build_anchor_trees(group, anchor_labels)
        for key, group in _iter_comparable_groups(anchors, anchor_labels, same_label)
    }
    for part in parts:
        candidate_labels = encode_labels(part)
        for key, candidates in _iter_comparable_groups(
            part, candidate_labels, same_label
        ):
            for tile, (anchor_block, tree) in product(
                _iter_candidate_tiles(candidates, key not in seen_keys),
                trees_by_key.get(key, ()),
            ):
                search_tile(anchor_block, tree, tile, candidate_labels[tile.rows])
            seen_keys.add(key)

    window_indices, ranks = np.nonzero(np.arange(depth) < top_candidates.sizes[:, None])
    matches = {
        "anchor_id": anchors["vec_id"].take(
            np.searchsorted(offsets, window_indices, "right") - 1
        ),
        "window": windows.take(window_indices).cast(
            pa.struct([field.with_nullable(True) for field in windows.type])
        ),
        "vec_id": top_candidates.ids[window_indices, ranks],
        "score": top_candidates.scores[window_indices, ranks],
    }
    return pa.table(matches).to_batches()


def _iter_comparable_groups(
    table: pa.Table, labels: np.ndarray, by_label: bool
) -> Iterator[tuple[tuple[int, ...], Block]]:
    """Yield groups of comparable rows, keyed by vector length and optionally by label."""
    for length, block in by_length(table).items():
        if by_label:
            yield from (
                ((length, label), block.take(rows))
                for label, rows in group_indices_by_value(labels[block.rows])
            )
        else:
            yield (length,), block


def _build_anchor_trees(
    anchors: Block, labels: np.ndarray
) -> list[tuple[Block, AnchorTree]]:
    """Build spanning trees of bounded size, grouping by label because same-label anchors tend to be close."""
    order = np.argsort(labels[anchors.rows], kind="stable")
    groups = (
        anchors.take(order[chunk]) for chunk in iter_slices(len(order), TREE_ANCHORS)
    )
    return [(group, build_spanning_tree(group.vectors)) for group in groups]


def _iter_candidate_tiles(candidates: Block, is_first: bool) -> Iterator[Block]:
    """Yield candidate tiles. The very first is small, so the windows narrow before most candidates arrive."""
    first_tile_size = FIRST_TILE if is_first else TILE_CANDIDATES
    offsets = [
        0,
        *range(first_tile_size, len(candidates.ids), TILE_CANDIDATES),
        len(candidates.ids),
    ]
    return (candidates.take(slice(start, end)) for start, end in pairwise(offsets))
