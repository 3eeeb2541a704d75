"""Vectorized multi-pattern string matching.

This scan reads every byte of every review, so it dominates the cost of all text jobs. Spark's built-in
option is a regular expression with one alternative per term. Traversing a trie from all word starts
in an Arrow batch at once is several times faster and also finds overlapping terms.

A large lexicon is split into *shards* of consecutive patterns, each broadcast as a separate trie.
A word start is only checked against shards that have a pattern beginning with the same byte.
"""

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nearly all transitions start near the root. This many states use a dense lookup table; the rest use binary search.
DENSE_STATES = 4096

_ROOT = 1
# This byte never occurs in UTF-8, so no term can match across it.
_BETWEEN_TEXTS = 0xFF
_ASCII_WORD = np.array(
    [i < 128 and (chr(i).isalnum() or chr(i) == "_") for i in range(256)]
)


class Trie(NamedTuple):
    """Trie over the patterns of one shard. States are numbered breadth-first, and 0 is the dead state.

    Attributes:
        edges: Sorted edge keys, encoded as ``256 * state + byte``. Edge ``i`` leads to state ``_ROOT + 1 + i``.
        steps: Dense transition table, indexed by edge key, for up to ``DENSE_STATES`` states.
        is_ending: Whether each state is the terminal state of a pattern.
        endings: Terminal state of each pattern, ascending. ``is_prefix`` and ``terms`` are in the same order.
    """

    edges: np.ndarray
    steps: np.ndarray
    is_ending: np.ndarray
    endings: np.ndarray
    is_prefix: np.ndarray
    terms: pa.Array

    def follow(self, edge_keys: np.ndarray) -> np.ndarray:
        """Return the target state of each edge, or 0 if the edge does not exist."""
        next_states = self.steps.take(edge_keys, mode="clip")
        sparse_idx = np.flatnonzero(edge_keys >= len(self.steps))
        edge_idx = np.searchsorted(
            self.edges, edge_keys[sparse_idx].astype(self.edges.dtype)
        )
        next_states[sparse_idx] = (_ROOT + 1 + edge_idx) * (
            self.edges.take(edge_idx, mode="clip") == edge_keys[sparse_idx]
        )
        return next_states

    def walk(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the start offset, end offset and pattern index of every match beginning at one of ``starts``."""
        matches = [np.empty((3, 0), np.int64)]
        state, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            state = self.follow(state.astype(np.int64) << 8 | data[starts + length])
            active = np.flatnonzero(state)
            starts, state, length = starts[active], state[active], length + 1
            terminal = np.flatnonzero(self.is_ending[state])
            low, high = (
                np.searchsorted(self.endings, state[terminal], side)
                for side in ("left", "right")
            )
            match_starts = np.repeat(starts[terminal], high - low)
            matches.append(
                np.stack(
                    [
                        match_starts,
                        match_starts + length,
                        _concat_ranges(low, high - low),
                    ]
                )
            )
        return np.hstack(matches)


def build_trie(terms: pa.Array, patterns: pa.Array, is_prefix: pa.Array) -> Trie:
    """Build a trie from each term's non-empty pattern. ``is_prefix`` marks patterns that may end mid-word."""
    data, offsets = _get_bytes_and_offsets(patterns)
    states = np.full(len(patterns), _ROOT)
    levels = [np.empty(0, np.int64)]
    num_states = _ROOT + 1
    active = np.arange(len(patterns))
    cursors = offsets[:-1]
    while len(active):
        level, child = np.unique(
            states[active] << 8 | data[cursors], return_inverse=True
        )
        states[active], num_states = num_states + child, num_states + len(level)
        levels.append(level)
        has_next = cursors + 1 < offsets[active + 1]
        active = active[has_next]
        cursors = cursors[has_next] + 1

    edges = np.concatenate(levels).astype(
        np.uint32 if num_states <= 1 << 24 else np.int64
    )
    transitions = np.zeros(256 * min(num_states, DENSE_STATES), np.int32)
    dense_edges = edges[edges < len(transitions)]
    transitions[dense_edges] = _ROOT + 1 + np.arange(len(dense_edges))
    order = np.argsort(states, kind="stable")
    is_terminal = np.bincount(states, minlength=num_states) > 0
    terminal_states = states[order].astype(np.int32)
    return Trie(
        edges,
        transitions,
        is_terminal,
        terminal_states,
        np.asarray(is_prefix)[order],
        terms.take(order),
    )


def find_terms(
    text: Column, shards: Sequence[Broadcast], with_words: bool = False
) -> Column:
    """Return an array of the terms matched in a text, including duplicates. Null text yields an empty array.

    ``shards`` is one or more broadcasts, each holding the fields of a ``Trie``. A pattern matches where no word
    character precedes it and, unless it is a prefix, none follows. If ``with_words`` is set, return
    ``(term, word)`` structs, where ``word`` is the match extended to the end of its word.
    """

    def scan(texts: pa.Array) -> pa.Array:
        data, is_word_byte, separator_offsets = _build_byte_buffer(texts)
        boundaries = np.flatnonzero(~is_word_byte)
        tries = [Trie(*shard.value) for shard in shards]
        spans = []
        terms = []
        for trie, starts in zip(
            tries, _route_to_tries(data, boundaries[:-1] + 1, tries)
        ):
            matches = trie.walk(data, starts)
            matches = matches[:, trie.is_prefix[matches[2]] | ~is_word_byte[matches[1]]]
            spans.append(matches[:2])
            terms.append(trie.terms.take(matches[2]))
        start, end = np.hstack(spans)
        order = np.argsort(start, kind="stable")
        start = start[order]
        end = end[order]
        values = pa.concat_arrays(terms).take(order)
        if with_words:
            lengths = boundaries[np.searchsorted(boundaries, end)] - start
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            buffers = pa.py_buffer(offsets), pa.py_buffer(
                data[_concat_ranges(start, lengths)]
            )
            matched_words = pa.StringArray.from_buffers(len(lengths), *buffers)
            values = pa.StructArray.from_arrays(
                [values, matched_words], ["term", "word"]
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(start, separator_offsets).astype(np.int32), values
        )

    element_type = "struct<term: string, word: string>" if with_words else "string"
    return F.arrow_udf(scan, f"array<{element_type}>")(F.make_valid_utf8(text))


def _route_to_tries(
    data: np.ndarray, starts: np.ndarray, tries: Sequence[Trie]
) -> Iterable[np.ndarray]:
    """For each trie, return the start offsets whose first byte could begin one of its patterns."""
    if len(tries) == 1:
        return [starts]
    counts = np.bincount(data[starts], minlength=256)
    starts_by_byte = starts[np.argsort(data[starts], kind="stable")]
    offsets = np.cumsum(counts) - counts
    first_bytes_per_trie = (
        np.flatnonzero(trie.follow(_ROOT << 8 | np.arange(256))) for trie in tries
    )
    return (
        starts_by_byte[_concat_ranges(offsets[first_bytes], counts[first_bytes])]
        for first_bytes in first_bytes_per_trie
    )


def _build_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte buffer with separators around each text, a mask of its word bytes, and the separator offsets."""
    content, offsets = _get_bytes_and_offsets(texts.fill_null(""))
    data = np.insert(content, offsets, _BETWEEN_TEXTS)
    is_word_byte = _ASCII_WORD[data]
    non_ascii = np.flatnonzero((data >= 0x80) & (data != _BETWEEN_TEXTS))
    chars = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1")
    is_word_byte[non_ascii] = np.char.isalnum(chars)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return data, is_word_byte, offsets + np.arange(len(offsets))


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
