"""Plan sequence packing: which lengths to combine, and how often, to minimize padding (Krell et al., 2021).

The plan is computed from a length histogram, so its cost depends on the window size but not on the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np

# The item sizes packed into one window, in descending order.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_packing(
    histogram: np.ndarray, depth: int = 3, max_padding: int = 0
) -> Counter[Pattern]:
    """Return the number of windows to fill with each pattern so that every item is packed exactly once.

    ``histogram[size]`` counts the items of each size, up to the window size. Non-negative least squares
    gives repeat counts for the patterns with at most ``depth`` items and ``max_padding`` unused tokens.
    The counts are rounded and capped by the available items, and the remainder is packed greedily.
    """
    remaining = np.array(histogram, np.int64)
    plan = Counter()
    patterns = list(
        enumerate_patterns(
            _present_sizes(remaining), len(remaining) - 1, depth, max_padding
        )
    )
    repeats = solve_repeats(patterns, remaining)
    for pattern_idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        _apply_pattern(
            plan, remaining, patterns[pattern_idx], round(repeats[pattern_idx])
        )
    while remaining[1:].any():
        _apply_pattern(
            plan, remaining, _best_fit_pattern(remaining), int(remaining.sum())
        )
    return +plan


def planned_sizes(histogram: np.ndarray, step: int) -> np.ndarray:
    """Map each length to a bucket size, reducing the number of distinct sizes in the plan.

    Lengths are rounded up to a multiple of ``step``. A length with more than twice the average bucket's
    count stays exact, since rounding it could fit one fewer such item in every window.
    """
    lengths = np.arange(len(histogram))
    is_common = histogram * (len(histogram) / step) > 2 * histogram.sum()
    sizes = np.flatnonzero((lengths % step == 0) | (lengths == lengths[-1]) | is_common)
    return sizes[np.searchsorted(sizes, lengths)]


def enumerate_patterns(
    sizes: list[int], capacity: int, depth: int, max_padding: int
) -> Iterator[Pattern]:
    """Yield every pattern of at most ``depth`` items that fills ``capacity`` to within ``max_padding``.

    ``sizes`` must be sorted in ascending order.
    """
    if capacity <= max_padding:
        yield ()
        return
    for i in reversed(range(bisect_right(sizes, capacity))):
        if sizes[i] * depth < capacity - max_padding:
            return
        yield from (
            (sizes[i], *rest)
            for rest in enumerate_patterns(
                sizes[: i + 1], capacity - sizes[i], depth - 1, max_padding
            )
        )


def solve_repeats(patterns: list[Pattern], histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize squared token error against the histogram.

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are sizes,
    so the rounding error is small. Errors are weighted by size so that the leftover items are small
    rather than large, and pack tightly afterwards.
    """
    repeats = np.zeros(len(patterns))
    if not patterns:
        return repeats
    depth = max(map(len, patterns))
    pattern_sizes = np.array(
        [sizes + (0,) * (depth - len(sizes)) for sizes in patterns]
    )
    weights = np.linspace(0, 1, len(histogram)) ** 2
    target = histogram / histogram.max()
    active = np.empty(0, np.intp)
    coefs = np.empty(0)
    gram = np.empty((0, 0))
    for _ in range(10 * np.count_nonzero(histogram)):
        fitted = np.bincount(
            pattern_sizes[active].ravel(), np.repeat(coefs, depth), len(histogram)
        )
        neg_gradient = (weights * (target - fitted))[pattern_sizes.T].sum(axis=0)
        neg_gradient[active] = 0
        if neg_gradient.max() <= _TOLERANCE:
            break
        active = np.append(active, neg_gradient.argmax())
        coefs = np.append(coefs, 0)
        gram = np.pad(gram, (0, 1))
        column = weights * np.bincount(
            pattern_sizes[active[-1]], minlength=len(histogram)
        )
        gram[-1] = gram[:, -1] = column[pattern_sizes[active]].sum(axis=1)
        while (
            (
                unconstrained := np.linalg.solve(
                    gram, (weights * target)[pattern_sizes[active]].sum(axis=1)
                )
            )
            < 0
        ).any():
            step_sizes = np.divide(
                coefs,
                coefs - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            coefs = np.maximum(coefs + step_sizes.min() * (unconstrained - coefs), 0)
            active = active[keep_mask]
            coefs = coefs[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        coefs = unconstrained
    repeats[active] = coefs * histogram.max()
    return repeats


def _apply_pattern(
    plan: Counter[Pattern], remaining: np.ndarray, pattern: Pattern, max_repeats: int
) -> None:
    """Add a pattern to the plan up to ``max_repeats`` times, consuming the available items in ``remaining``."""
    sizes, counts = np.unique(pattern, return_counts=True)
    repeats = min(max_repeats, int((remaining[sizes] // counts).min()))
    remaining[sizes] -= repeats * counts
    plan[pattern] += repeats


def _best_fit_pattern(remaining: np.ndarray) -> Pattern:
    """Fill one window greedily by repeatedly taking the largest remaining item that fits."""
    sizes = _present_sizes(remaining)
    capacity = len(remaining) - 1
    pattern = []
    while sizes := sizes[: bisect_right(sizes, capacity)]:
        size = sizes.pop()
        count = min(int(remaining[size]), capacity // size)
        pattern += [size] * count
        capacity -= size * count
    return tuple(pattern)


def _present_sizes(histogram: np.ndarray) -> list[int]:
    return (np.flatnonzero(histogram[1:]) + 1).tolist()
