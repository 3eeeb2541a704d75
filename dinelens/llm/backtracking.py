"""Byte-pair encoding (BPE) tokenization by backtracking search instead of iterative merging.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first, until no
merge applies. A sequence of pieces is the BPE output if and only if every adjacent pair is
*compatible*: running BPE on just their characters returns the same two pieces. The search therefore
tries the longest matching piece first and falls back to shorter ones until one is compatible with
the previous piece. At most one compatible sequence ends at any position, so dead-end positions are
marked and never revisited. This keeps the running time linear in the word length.
"""

from collections.abc import Mapping
from math import inf

import ahocorasick

from dinelens.llm.word_cache import BoundedCache


class BacktrackingSplitter:
    """Splits words into BPE pieces. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._compatible = BoundedCache(self._survives_merging)
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self._shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in scores), piece[0]
                )
        self._matcher.make_automaton()

    def split(self, word: str) -> list[str]:
        """Return the BPE pieces of a word, in order."""
        longest_matches = list(word)
        if len(word) < 2 or not self._shorter:
            return longest_matches
        for last_pos, (offset, piece) in self._matcher.iter(word):
            longest_matches[last_pos - offset] = piece

        compatible = self._compatible
        fallbacks = self._shorter
        word_length = len(word)
        dead_end_bitmap = bytearray(word_length // 8 + 1)
        pieces, pos, piece = [""], 0, longest_matches[0]
        while True:
            end = pos + len(piece)
            if (
                not dead_end_bitmap[end >> 3] >> (end & 7) & 1
                and compatible[pieces[-1], piece]
            ):
                pieces.append(piece)
                if end == word_length:
                    return pieces[1:]
                pos, piece = end, longest_matches[end]
                continue
            while piece not in fallbacks:
                dead_end_bitmap[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = fallbacks[piece]

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE splits two concatenated pieces back into the same pair. The first may be empty."""
        left, right = pair
        get_score = self._scores.get
        parts = list(left + right)
        merge_scores = [get_score(a + b, -inf) for a, b in zip(parts, parts[1:])]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            pos = merge_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], -inf)
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(parts[pos] + parts[pos + 1], -inf)
        return parts == ([left, right] if left else [right])
