"""Plan sequence packing from a histogram of piece lengths.

Follows Krell et al. (2021): enumerate the patterns of up to three lengths that fill a sequence
exactly, fit their repeat counts to the histogram by non-negative least squares, round, and pack
the residual. The cost depends on the sequence length, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

# Maps each pattern of lengths to its repeat count.
PackingPlan = Counter[tuple[int, ...]]

# There are about capacity**2 / 12 triples, so only pairs are enumerated above this capacity.
_MAX_TRIPLE_CAPACITY = 4096
_PRICING_STEPS = 30
_DESCENT_STEPS = 100


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Build a packing plan with exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The last histogram index is the sequence capacity. Repeat counts are rounded to the nearest
    integer, or down if that needs fewer sequences.
    """
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    order = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 0.5)]
    selected_patterns = [
        tuple(filter(None, pattern)) for pattern in patterns[order].tolist()
    ]
    plans = []
    for rounded_repeats in (np.rint(repeats[order]), np.floor(repeats[order])):
        plan, remaining = Counter(), histogram.tolist()
        for pattern, max_repeats in zip(selected_patterns, rounded_repeats):
            _allocate_pattern(plan, remaining, pattern, int(max_repeats))
        _pack_residual(plan, remaining)
        plans.append(+plan)
    return min(plans, key=Counter.total)


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths that sum to the capacity, padded with 0."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    patterns = [np.empty((0, 3), np.intp)]
    for shortest in (
        lengths[3 * lengths <= capacity] if capacity <= _MAX_TRIPLE_CAPACITY else [0]
    ):
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[is_present[capacity - shortest - middle]]
        patterns.append(
            np.c_[capacity - shortest - middle, middle, np.full(len(middle), shortest)]
        )
    return np.vstack(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Residuals are weighted by length, since leftover short pieces are easy to pack. Accelerated
    projected gradient descent runs on a working set, which each pricing step extends with the
    best-scoring pattern for each length. This keeps the solution sparse and rounding error small.
    """
    weights = np.linspace(0, 1, len(histogram))
    repeats = np.zeros(len(patterns))
    rng = np.random.default_rng(0)
    all_lengths = np.ascontiguousarray(patterns.T)

    def count_pieces(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, counts, len(histogram)) for column in lengths)

    for _ in range(_PRICING_STEPS):
        is_active = repeats > 0
        residual = weights * (
            histogram - count_pieces(all_lengths[:, is_active], repeats[is_active])
        )
        # Jitter the scores so that lengths do not all pair with the same few other lengths.
        scores = residual[all_lengths].sum(axis=0) * rng.uniform(0.5, 1, len(patterns))
        if scores.max(initial=0) < 1e-3:
            break
        for column in all_lengths:
            best_scores = np.full(len(histogram), np.finfo(float).tiny)
            np.maximum.at(best_scores, column, scores)
            is_active |= scores == best_scores[column]

        lengths = np.ascontiguousarray(all_lengths[:, is_active])
        curvature = (weights * count_pieces(lengths, np.ones(lengths.shape[1])))[
            lengths
        ].sum(axis=0)
        current = lookahead = repeats[is_active]
        for step in range(_DESCENT_STEPS):
            neg_gradient = (weights * (histogram - count_pieces(lengths, lookahead)))[
                lengths
            ].sum(axis=0)
            previous = current
            current = (lookahead + neg_gradient / curvature).clip(min=0)
            lookahead = current + step / (step + 3) * (current - previous)
        repeats[is_active] = current
    return repeats


def _allocate_pattern(
    plan: PackingPlan, remaining: list[int], pattern: tuple[int, ...], max_repeats: int
) -> None:
    """Add ``pattern`` to ``plan`` up to ``max_repeats`` times, consuming ``remaining`` pieces."""
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in Counter(pattern).items())
    )
    plan[pattern] += repeats
    for length in pattern:
        remaining[length] -= repeats


def _pack_residual(plan: PackingPlan, remaining: list[int]) -> None:
    """Greedily pack all remaining pieces, combining the longest with its best-fitting subset."""
    capacity = len(remaining) - 1
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            available = [*remaining[:longest], remaining[longest] - 1]
            _allocate_pattern(
                plan,
                remaining,
                (longest, *_find_best_fit(available, capacity - longest)),
                remaining[longest],
            )


def _find_best_fit(available: Sequence[int], capacity: int) -> list[int]:
    """Return the lengths that best fill ``capacity`` (bitset subset sum), preferring long ones."""
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in range(min(capacity, len(available) - 1), 0, -1):
        for _ in range(
            available[length] and min(available[length], capacity // length)
        ):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
