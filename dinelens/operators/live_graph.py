"""Incrementally maintain a k-nearest-neighbor graph as the rating matrix changes.

A similarity depends only on its two vectors, so similarities between unchanged ids stay valid and
an unchanged id only needs comparing with the changed ones. Unchanged ids outside its neighbor list
are known to rank below its previous last neighbor. The updated list is therefore exact if it is
still full and ends at or above that cutoff, or if the previous list was not full. Only the remaining
lists and those of the changed ids are recomputed.

Once half of the ids have changed, updating a list that lost neighbors costs about as much as recomputing
it, and often fails. Such lists are then recomputed directly, and only the rest are updated incrementally.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.codes import IdEncoding
from dinelens.operators.neighbors import NeighborSearch, strongest
from dinelens.operators.ratings import Axis
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize, materialize_with_metrics, share

_EDGE_COLUMNS = ("id", "other_id", "overlap", "similarity")


class _EncodedMatrix:
    """A matrix's id encoding (``codes``) and encoded ``ratings``, built once and reused across searches."""

    def __init__(self, matrix: DataFrame) -> None:
        self.codes = IdEncoding(matrix)
        self.ratings = self.codes.encode(matrix)


@dataclass(frozen=True)
class IncrementalKnnGraph:
    """The ``k`` nearest neighbors of each id on an axis, requiring an overlap of at least ``min_overlap``.

    The graph's *state* is a single table of edges ``(id, other_id, overlap, similarity, rank)``, plus one
    self-edge per id with a null rank and the ``digest`` of its vector. A single write therefore keeps the edges
    consistent with their input digests. Matrices and states are read repeatedly and should be materialized.
    """

    axis: Axis
    min_overlap: int
    k: int

    def build(self, matrix: DataFrame) -> DataFrame:
        """Build the graph state from scratch by searching all ids in the matrix."""
        return _build_state(
            self._nearest(_EncodedMatrix(matrix)), self._digests(matrix)
        )

    def refresh(self, state: DataFrame, matrix: DataFrame) -> DataFrame:
        """Incrementally update the state of any earlier matrix, giving the same result as ``build``.

        Handles inserted, updated and deleted ratings and ids. If the state was built with a different
        ``k`` or ``min_overlap``, every id is treated as changed.
        """
        previous_digests = state.where("rank is null").selectExpr(
            "id", "digest as before"
        )
        joined_digests = self._digests(matrix).join(previous_digests, "id", "full")
        ids, changed_count, total_count = materialize_with_metrics(
            joined_digests.selectExpr(
                "id", "digest", "not digest <=> before as changed"
            ),
            "count_if(changed)",
            "count(*)",
        )
        if not changed_count:
            return state
        if changed_count == total_count:
            return self.build(matrix)

        changed_ids = share(ids.where("changed").select("id"))
        if 2 * changed_count >= total_count:
            ids = _mark_affected(ids, state, changed_ids)
        else:
            ids = ids.selectExpr("*", "changed as affected")
        affected_ids = ids.where("affected").select("id")
        unaffected_ids = share(ids.where("not affected").select("id"))
        previous_edges = share(
            join_lookup(state.where("rank is not null"), unaffected_ids, ["id"], "semi")
        )
        valid_edges = join_lookup(
            previous_edges, changed_ids.toDF("other_id"), ["other_id"], "anti"
        )
        encoded_matrix = _EncodedMatrix(matrix)
        new_edges = self._nearest(encoded_matrix, unaffected_ids, changed_ids)
        updated_edges = materialize(
            strongest(
                valid_edges.select(*_EDGE_COLUMNS).union(
                    new_edges.select(*_EDGE_COLUMNS)
                ),
                self.k,
            )
        )

        stale_ids = materialize(
            affected_ids.union(self._fallen_short(previous_edges, updated_edges))
        )
        edges = join_lookup(updated_edges, stale_ids, ["id"], "anti").unionByName(
            self._nearest(encoded_matrix, stale_ids)
        )
        return _build_state(edges, ids.where("digest is not null"))

    def _nearest(
        self,
        matrix: _EncodedMatrix,
        sources: DataFrame | None = None,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        encoded_ids = (
            None if ids is None else matrix.codes.encode(ids, id=self.axis)
            for ids in (sources, candidates)
        )
        edges = NeighborSearch(
            matrix.ratings, self.axis, self.min_overlap, *encoded_ids
        ).nearest(self.k)
        return matrix.codes.decode(edges, id=self.axis, other_id=self.axis)

    def _digests(self, matrix: DataFrame) -> DataFrame:
        entry_hash = F.xxhash64(
            F.lit(self.k), F.lit(self.min_overlap), "feature", "stars"
        )
        return (
            self.axis.entries(matrix)
            .groupBy("id")
            .agg(F.bit_xor(entry_hash).alias("digest"))
        )

    def _fallen_short(
        self, previous_edges: DataFrame, updated_edges: DataFrame
    ) -> DataFrame:
        """Return ids whose neighbor list was full but is now shorter or ends below its previous cutoff."""
        cutoffs = previous_edges.where(f"rank = {self.k}").selectExpr(
            "id", "similarity as floor", "other_id as last_id"
        )
        kth_neighbors = cutoffs.join(
            updated_edges.where(f"rank = {self.k}"), "id", "left"
        )
        return kth_neighbors.where(
            "(similarity > floor or similarity = floor and other_id <= last_id) is not true"
        ).select("id")


def _mark_affected(
    ids: DataFrame, state: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Flag ids that changed or have a changed neighbor. A hash collision only costs an extra search."""
    edges = state.selectExpr("hash(id) as source", "hash(other_id) as listed")
    stale_edges = join_lookup(
        edges, share(changed_ids.selectExpr("hash(id) as listed")), ["listed"], "semi"
    )
    affected_sources = share(
        stale_edges.selectExpr("source", "true as loses").distinct()
    )
    flagged_ids = join_lookup(
        ids.selectExpr("*", "hash(id) as source"), affected_sources, ["source"], "left"
    )
    return materialize(
        flagged_ids.selectExpr(*ids.columns, "changed or loses is not null as affected")
    )


def _build_state(edges: DataFrame, digests: DataFrame) -> DataFrame:
    return edges.unionByName(
        digests.selectExpr("id", "id as other_id", "digest"), allowMissingColumns=True
    )
