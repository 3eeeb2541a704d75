"""BagMinHash (Ertl, 2018): signatures whose per-component collision probability is the weighted Jaccard similarity.

Weights are discretized into integer levels. Each level of each element is a rate-1 Poisson process
whose points are assigned to random components. A component's value is its minimum arrival time over
the levels in the bag. Two bags match on a component if and only if they share the level it came from.

Rather than being enumerated, levels are arranged in binary trees over (0, 1], (1, 2], (2, 4], (4, 8]
and so on, where each node is the superposition of its levels' processes. A node is split only while
its first arrival time is below the signature's maximum, so large weights cost little more than small
ones. Random numbers are derived by hashing the element and the node, so they are consistent across
bags. Each iteration is vectorized over all bags in a chunk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dinelens.llm.batches import counts_to_offsets, enumerate_runs
from dinelens.llm.hashing import (
    WHITESPACE_SPLIT_TABLE,
    GOLDEN_RATIO_64,
    RollingHash,
    mix64,
)

_MAX_RUN = 64


class Bags(NamedTuple):
    """Concatenated weighted sets: hashed ``elements``, integer ``weights``, and per-bag offsets in ``bounds``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class _Nodes(NamedTuple):
    """Poisson processes that each span ``width`` levels, with their first arrival ``time``.

    ``holds`` is the number of levels the bag contains, counted from the node's lowest level.
    """

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    width: np.ndarray
    holds: np.ndarray

    def where(self, mask: np.ndarray) -> "_Nodes":
        indices = np.flatnonzero(mask)
        return _Nodes(*(column[indices] for column in self))


def build_shingle_bags(texts: pa.Array, shingle_size: int, hasher: RollingHash) -> Bags:
    """Return each text's shingles of ``shingle_size`` lowercased words and their counts, sorted by hash.

    A shorter text, including an empty one, produces a single shingle of all its words.
    """
    tokens, text_ids = hasher.token_hashes(texts, WHITESPACE_SPLIT_TABLE)
    token_counts = np.bincount(text_ids, minlength=len(texts))
    shingle_counts = np.maximum(token_counts - shingle_size + 1, 1)
    text_ids, positions = enumerate_runs(shingle_counts)
    starts = counts_to_offsets(token_counts)[text_ids] + positions
    offsets = counts_to_offsets(shingle_counts)
    shingles = hasher.spans(
        tokens, starts, starts + np.minimum(token_counts, shingle_size)[text_ids]
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Bags(
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute one signature of ``num_components`` values per bag. Zero-weight bags get infinite values."""
    signatures = np.full((len(bags.bounds) - 1, num_components), np.inf)
    bag_ids = np.repeat(np.arange(len(signatures)), np.diff(bags.bounds))
    has_weight = bags.weights > 0
    base_seeds = mix64(bags.elements[has_weight] + GOLDEN_RATIO_64)
    levels = [(bag_ids[has_weight], base_seeds, _sample_exponential(base_seeds))]
    _update_minima(signatures, *levels[0])

    nodes = _build_root_nodes(bag_ids, bags)
    while len(nodes.bag):
        leaves = nodes.where(nodes.width == 1)[:3]
        _update_minima(signatures, *leaves)
        levels.append(leaves)
        nodes = _descend(
            nodes.where(
                (nodes.width > 1) & (nodes.time < signatures.max(axis=1)[nodes.bag])
            )
        )
    _sample_level_points(signatures, *map(np.concatenate, zip(*levels)))
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Different bands never share keys."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in (
        signatures.view(np.uint64)
        .reshape(len(signatures), -1, num_bands)
        .swapaxes(0, 1)
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def _build_root_nodes(bag_ids: np.ndarray, bags: Bags) -> _Nodes:
    """Build the root of every tree above the lowest level that an element's weight overlaps."""
    multilevel_indices = np.flatnonzero(bags.weights > 1)
    run_ids, height = enumerate_runs(np.frexp(bags.weights[multilevel_indices] - 1)[1])
    indices = multilevel_indices[run_ids]
    width = 1 << height
    seed = mix64(
        bags.elements[indices] + GOLDEN_RATIO_64 * (height + 2).astype(np.uint64)
    )
    return _Nodes(
        bag_ids[indices],
        seed,
        _sample_exponential(seed) / width,
        width,
        bags.weights[indices] - width,
    )


def _descend(nodes: _Nodes) -> _Nodes:
    """Trace each node's first point to its leaf, and return the leaves and the siblings along the path.

    The point goes to either child with equal probability. The sibling's first point arrives later.
    """
    results = [nodes.where(nodes.width == 1)]
    while len(nodes.bag):
        width = nodes.width // 2
        is_upper = (nodes.seed & 1).astype(bool)
        lower_seed = mix64(nodes.seed + GOLDEN_RATIO_64)
        upper_seed = mix64(nodes.seed - GOLDEN_RATIO_64)
        child_seed = np.where(is_upper, upper_seed, lower_seed)
        sibling_seed = np.where(is_upper, lower_seed, upper_seed)
        sibling_time = nodes.time + _sample_exponential(sibling_seed) / width
        siblings = _Nodes(
            nodes.bag,
            sibling_seed,
            sibling_time,
            width,
            nodes.holds - width * ~is_upper,
        )
        nodes = _Nodes(
            nodes.bag, child_seed, nodes.time, width, nodes.holds - width * is_upper
        )
        results += [
            siblings.where(siblings.holds > 0),
            nodes.where((nodes.holds > 0) & (width == 1)),
        ]
        nodes = nodes.where((nodes.holds > 0) & (width > 1))
    return _Nodes(*map(np.concatenate, zip(*results)))


def _sample_level_points(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    last_times: np.ndarray,
) -> None:
    """Sample more points per level, in growing batches, until they can no longer lower the signature."""
    num_drawn = 1
    while len(active := np.flatnonzero(last_times < signatures.max(axis=1)[bag_ids])):
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        batch_size = min(1 + num_drawn // 4, _MAX_RUN)
        draws = mix64(
            seeds
            + GOLDEN_RATIO_64
            * np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        times = _sample_exponential(draws)
        times[0] += last_times[active]
        for step in range(1, batch_size):
            times[step] += times[step - 1]
        _update_minima(signatures, bag_ids, draws, times)
        last_times = times[-1]
        num_drawn = num_drawn + batch_size


def _update_minima(
    signatures: np.ndarray, bag_ids: np.ndarray, draws: np.ndarray, times: np.ndarray
) -> None:
    """Update the signature minima in place. The low 24 bits of each draw select the component."""
    num_components = signatures.shape[1]
    flat_indices = bag_ids * num_components + (
        (draws.view(np.int64) & 0xFFFFFF) * num_components >> 24
    )
    np.minimum.at(signatures.reshape(-1), flat_indices.ravel(), times.ravel())


def _sample_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the high 40 bits of each draw to an exponential sample with mean 1."""
    return -np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40)
