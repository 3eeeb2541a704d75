"""Near-duplicate document detection using BagMinHash LSH banding and exact verification.

Two documents are linked if the weighted Jaccard similarity of their bags (multisets) of word shingles
reaches a threshold. A class is a connected component of those links.

1. Exact duplicates are collapsed into the document with the smallest id.
2. Documents whose signatures match on a band share a bucket. Each is verified only against the
   bucket's smallest id, which resolves a near-duplicate group of any size in linear time.
3. A bucket whose members are still in different classes may contain more links. Its cross-class
   pairs are verified too: directly if it is small, otherwise after an exact prefix filter. Candidate
   groups that remain large, as with templated text, are verified in blocks rather than pairwise.

No link within a bucket is missed, and the number of candidate pairs stays linear in the number of
documents. Every aggregate is joined back to its rows in a way that lets adaptive query execution
split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from dinelens.llm.batches import map_texts, struct_array
from dinelens.llm.bloom import apply_bloom_filter, split_by_bloom_filter
from dinelens.llm.columns import text_or_empty, with_struct_fields
from dinelens.llm.crowds import link_candidate_groups
from dinelens.llm.hashing import RollingHash
from dinelens.operators.components import connected_components
from dinelens.operators.skew import join_lookup, join_splittable, filter_by_ids
from dinelens.sources.storage import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    share,
)

# Floating-point tolerance, so that a similarity equal to the threshold passes regardless of rounding.
_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by
    default 1 in 20,000 at the threshold and 1 in 5 billion at 0.9. ``small_bucket`` only selects
    among the exact verification strategies in step 3.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    small_bucket: int = 16


class _Duplicates(NamedTuple):
    """Each ``doc_id`` with its ``class_id`` and number of ``rows``, and the links ``(a, b, similarity)``."""

    classes: DataFrame
    links: DataFrame


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``class_id``, the smallest id in its class.

    Words are split on ASCII whitespace and lower-cased. A text shorter than a shingle is a single
    shingle, so it matches only the same words, and null, empty and blank texts form one class. Texts
    are not truncated, and the threshold is inclusive. Rows with a null id are excluded. Rows with the
    same id count as one document, using the text with the smallest SHA-256 if they differ. Other
    columns are ignored, and empty input gives empty output.
    """
    return materialize_with_cleanup(
        lambda: _find_duplicates(docs, similarity, text).classes.drop("rows")
    )


def near_duplicate_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return the links behind ``near_duplicate_classes``: ``doc_id``, a smaller ``partner_id`` and ``similarity``.

    These verified links span every class. Pairs that are already connected transitively may be omitted.
    """
    return materialize_with_cleanup(
        lambda: _find_duplicates(docs, similarity, text).links.toDF(
            "doc_id", "partner_id", "similarity"
        )
    )


def near_duplicate_report(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return ``near_duplicate_classes`` with each document's number of ``near_duplicate_links`` and best match.

    The added columns are ``verified_links``, ``partner_id`` and ``similarity``; ties go to the larger id.
    A document in a singleton class gets 0, null and null.
    """

    def build_report() -> DataFrame:
        classes, links = _find_duplicates(docs, similarity, text)
        links_by_doc = links.selectExpr(
            "stack(2, a, b, b, a) as (doc_id, partner_id)", "similarity"
        ).groupBy("doc_id")
        link_stats = links_by_doc.agg(
            F.expr("count(*) as links"),
            F.expr("max(struct(similarity, partner_id)) as best"),
        )
        return classes.join(link_stats, "doc_id", "left").selectExpr(
            "doc_id",
            "class_id",
            "nvl(links, 0) as verified_links",
            "best.partner_id",
            "best.similarity",
        )

    return materialize_with_cleanup(build_report)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each of the ``near_duplicate_classes``.

    Rows with a null id belong to no class and are all retained. A Bloom filter lets nearly all
    retained rows bypass the shuffle.
    """
    duplicates = materialize_with_cleanup(
        lambda: _find_duplicates(docs, similarity, text).classes.where(
            "doc_id != class_id or rows > 1"
        )
    )
    keyed_df = docs.select(
        "doc_id",
        F.sha2(text_or_empty(text), 256).alias("digest"),
        F.struct("*").alias("row"),
    )
    candidate_df, unique_df = split_by_bloom_filter(
        keyed_df.where("doc_id is not null"), duplicates, "doc_id"
    )
    canonical_df = join_lookup(
        candidate_df,
        duplicates.where("doc_id != class_id").select("doc_id"),
        ["doc_id"],
        "anti",
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    deduplicated_df = canonical_df.withColumn("nth", row_number).where("nth = 1")
    return (
        docs.where("doc_id is null")
        .union(unique_df.select("row.*"))
        .union(deduplicated_df.select("row.*"))
    )


def _find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, text: str
) -> _Duplicates:
    texts = docs.select(
        F.col("doc_id").alias("node"), text_or_empty(text).alias("text")
    ).dropna()
    digest = F.unhex(F.sha2("text", 256))
    signatures = materialize(
        texts.select(
            "node", digest.alias("digest"), _band_keys(similarity).alias("keys")
        )
    )
    node_aggs = (
        F.expr("min(digest) as digest"),
        F.expr("min_by(keys, digest) as keys"),
        F.expr("count(*) as rows"),
    )
    nodes = signatures.groupBy("node").agg(*node_aggs)
    digest_aggs = (
        F.expr("min(node) as node"),
        F.expr("any_value(keys) as keys"),
        F.expr("count(*) as copies"),
    )
    canonical_nodes = materialize(nodes.groupBy("digest").agg(*digest_aggs))

    members = _bucket_members(canonical_nodes)
    candidates = share(members.select("node").distinct())
    candidate_texts = (
        apply_bloom_filter(texts, candidates, "node")
        .groupBy("node")
        .agg(F.min_by("text", digest).alias("text"))
    )
    roots, links = _link_bucket_members(
        members,
        _build_node_bags(candidate_texts.join(candidates, "node"), similarity),
        similarity,
    )

    duplicate_digests = canonical_nodes.where("copies > 1").selectExpr(
        "digest", "node as original"
    )
    doc_to_node = nodes.join(duplicate_digests, "digest", "left").selectExpr(
        "node as doc_id", "nvl(original, node) as node", "rows"
    )
    classes = doc_to_node.join(roots, "node", "left").selectExpr(
        "doc_id", "nvl(root, node) as class_id", "rows"
    )
    return _Duplicates(
        classes,
        links.union(
            doc_to_node.where("doc_id != node").selectExpr("doc_id", "node", "1d")
        ),
    )


def _link_bucket_members(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the component ``root`` of each ``node`` connected to a smaller node, and the verified links."""
    pivot_links = materialize(
        _verify(
            members.where("node != pivot").select("node", "pivot").distinct(),
            bags,
            similarity,
        )
    )
    roots = connected_components(pivot_links.select("a", "b"))
    unresolved_members, max_group_size = materialize_with_metrics(
        _find_unresolved_members(members, roots), "max(crowd)"
    )
    if max_group_size is None:
        return roots, pivot_links

    bags = materialize(bags.join(unresolved_members.select("node").distinct(), "node"))
    is_small = F.col("crowd") <= similarity.small_bucket
    large_bucket_nodes = (
        unresolved_members.where(~is_small).select("node", "root").distinct()
    )
    # The prefix filter covers every pair among members of large buckets, so small buckets skip those pairs.
    small_bucket_members = join_lookup(
        unresolved_members.where(is_small),
        large_bucket_nodes.selectExpr("node", "true as covered"),
        ["node"],
        "left",
    )
    pairs = (
        _meetings(small_bucket_members, "bucket")
        .where("covered is null or it.covered is null")
        .select("node", "it.node")
    )
    large_group_links = pivot_links.limit(0)
    if max_group_size > similarity.small_bucket:
        large_bucket_bags = bags.join(large_bucket_nodes, "node")
        prefixes, max_group_size = materialize_with_metrics(
            _prefixes(large_bucket_bags, similarity), "nvl(max(crowd), 0)"
        )
        prefix_pairs = _meetings(prefixes.where(is_small), "shingle").where(
            "size <= it.reach and it.size <= reach"
        )
        pairs = pairs.union(prefix_pairs.select("node", "it.node"))
        if max_group_size > similarity.small_bucket:
            large_group_links = link_candidate_groups(
                _build_candidate_groups(prefixes.where(~is_small), large_bucket_bags),
                _min_overlap_ratio(similarity),
            )

    ordered_pair_exprs = ("greatest(a, b) as a", "least(a, b) as b")
    verified_links = _verify(
        pairs.toDF("a", "b").selectExpr(*ordered_pair_exprs).distinct(),
        bags,
        similarity,
    )
    new_links = materialize(
        verified_links.union(large_group_links)
        .selectExpr(*ordered_pair_exprs, "similarity")
        .distinct()
    )
    return connected_components(
        new_links.select("a", "b").union(roots)
    ), pivot_links.union(new_links)


def _band_keys(similarity: SimilarityConfig) -> Column:
    hasher = RollingHash()
    shingle_words = similarity.shingle_words
    bands = similarity.bands

    def compute_batch_keys(texts: pa.Array) -> pa.ListArray:
        keys = compute_band_keys(
            compute_signatures(
                build_shingle_bags(texts, shingle_words, hasher),
                bands * similarity.band_rows,
            ),
            bands,
        )
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands, keys.ravel())

    return map_texts(F.col("text"), compute_batch_keys, "array<long>")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's smallest node) for buckets with two or more members."""
    entries = signatures.select(F.explode("keys").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    shared_buckets = materialize(buckets.where("members > 1").drop("members"))
    return materialize(
        apply_bloom_filter(entries, shared_buckets, "bucket").join(
            shared_buckets, "bucket"
        )
    )


def _build_node_bags(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's distinct ``shingles`` in unsigned ascending order, their ``counts`` and the bag ``size``."""
    hasher = RollingHash()

    def count_shingles(batch: pa.Array) -> pa.StructArray:
        shingles, counts, offsets = build_shingle_bags(
            batch, similarity.shingle_words, hasher
        )
        return struct_array(
            shingles=pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
            counts=pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            size=np.add.reduceat(counts, offsets[:-1]),
        )

    bag = map_texts(
        F.col("text"),
        count_shingles,
        "shingles array<long>, counts array<int>, size long",
    )
    return materialize(with_struct_fields(texts, bag).drop("text"))


def _verify(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs that meet the similarity threshold, as ``(a, b, similarity)``."""

    @F.arrow_udf("long")
    def compute_overlaps(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for first, second in batches:
            yield pa.array(
                list(map(_intersection_size, _iter_bags(first), _iter_bags(second))),
                pa.int64(),
            )

    bag = F.struct("shingles", "counts", "size")
    bag_pairs = pairs.toDF("a", "b").join(
        bags.select("node", bag).toDF("a", "first"), "a"
    )
    bag_pairs = bag_pairs.join(bags.select("node", bag).toDF("b", "second"), "b")
    overlap = F.explode(F.array(compute_overlaps("first", "second"))).alias("shared")
    pair_overlaps = bag_pairs.select(
        "a", "b", overlap, F.expr("first.size + second.size as together")
    )
    links = pair_overlaps.where(
        F.col("shared") >= _min_overlap_ratio(similarity) * F.col("together")
    )
    return links.selectExpr("a", "b", "shared / (together - shared) as similarity")


def _iter_bags(bags: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles, counts = (
        bags.field(name).values.to_numpy() for name in ("shingles", "counts")
    )
    for start, end in pairwise(bags.field("shingles").offsets.to_pylist()):
        yield shingles[start:end].view(np.uint64), counts[start:end]


def _intersection_size(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> int:
    """Return the size of the multiset intersection."""
    (shingles, counts), (other_shingles, other_counts) = first, second
    match_indices = np.minimum(
        other_shingles.searchsorted(shingles), len(other_shingles) - 1
    )
    return int(
        np.minimum(counts, other_counts[match_indices])[
            shingles == other_shingles[match_indices]
        ].sum()
    )


def _min_overlap_ratio(similarity: SimilarityConfig) -> float:
    """Return the minimum overlap for a link, as a fraction of the two bags' combined size."""
    return similarity.threshold / (1 + similarity.threshold) - _MARGIN


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets in which those members span multiple classes.

    The columns are ``bucket``, ``node``, ``root`` and ``crowd`` (the bucket's non-pivot member count).
    """
    labeled_members = (
        members.where("node != pivot")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    bucket_stats = labeled_members.groupBy("bucket").agg(
        F.expr("min(root) != max(root) as mixed"), F.expr("count(*) as crowd")
    )
    return join_lookup(labeled_members, bucket_stats.where("mixed"), ["bucket"]).select(
        "bucket", "node", "root", "crowd"
    )


def _meetings(members: DataFrame, key: str) -> DataFrame:
    """Self-join small groups on ``key``, pairing each node with every smaller node (``it``) in another class."""
    partners = members.select(key, F.struct(*members.drop(key).columns).alias("it"))
    return members.join(partners, key).where("root != it.root and node > it.node")


def _build_candidate_groups(prefixes: DataFrame, bags: DataFrame) -> DataFrame:
    """Return one bag per node in ``prefixes``, labeled with its connected component (``crowd``) over shared shingles."""
    components = connected_components(prefixes.select("node", "pivot")).toDF(
        "node", "crowd"
    )
    members = join_lookup(
        filter_by_ids(bags, prefixes.select("node"), "node"),
        components,
        ["node"],
        "left",
    )
    return materialize(members.withColumn("crowd", F.coalesce("crowd", "node")))


def _prefixes(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply the prefix filter, returning each ``shingle`` that could be the rarest one shared by a linked pair.

    Each row includes the shingle's node count (``crowd``) and smallest node (``pivot``).

    With shingles ordered from rare to common, the overlap of two bags cannot exceed either bag's
    suffix size (``rest``) starting at their first shared shingle. This gives a maximum partner size
    (``reach``). A passage shared by a large group sorts last, where the suffix is too small, so it
    only generates pairs for documents that consist almost entirely of that passage.
    """
    postings = bags.selectExpr(
        "node",
        "root",
        "size",
        "inline(arrays_zip(shingles, counts)) as (shingle, count)",
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.expr("count(*) as holders"), F.expr("min(root) != max(root) as mixed")
    )
    cross_class_postings = join_splittable(
        postings, doc_frequencies.where("mixed").drop("mixed"), ["shingle"]
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked_postings = cross_class_postings.withColumn(
        "rest", F.sum("count").over(suffix_window)
    )
    prefix_postings = ranked_postings.where(
        F.col("rest") >= (similarity.threshold - _MARGIN) * F.col("size")
    )
    max_partner_size = F.col("rest") / _min_overlap_ratio(similarity) - F.col("size")
    prefixes = materialize(
        prefix_postings.select(
            "shingle", "node", "root", "size", max_partner_size.alias("reach")
        )
    )

    size_bounds = prefixes.groupBy("shingle").agg(
        F.expr("min(size) as least"), F.expr("max(reach) as most")
    )
    eligible_prefixes = materialize(
        join_lookup(prefixes, size_bounds, ["shingle"]).where(
            "reach >= least and size <= most"
        )
    )
    shingle_aggs = (
        F.expr("count(*) as crowd"),
        F.expr("min(node) as pivot"),
        F.expr("min(root) != max(root) as mixed"),
    )
    cross_class_shingles = (
        eligible_prefixes.groupBy("shingle").agg(*shingle_aggs).where("mixed")
    )
    return join_lookup(eligible_prefixes, cross_class_shingles, ["shingle"]).drop(
        "least", "most", "mixed"
    )
