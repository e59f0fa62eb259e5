"""Compute a packing plan from a length histogram: which lengths to combine, and in how many sequences.

Uses the non-negative least squares (NNLS) packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its cost depends on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of length bins for the solver, and maximum number of chunks it combines per sequence.
LENGTH_CLASSES = 256
DEPTH = 3


@dataclass(frozen=True)
class PackingStrategy:
    """A combination of chunk `lengths` that makes up one sequence, used for `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `max_parts` non-increasing parts, each at most `max_value`."""
    if total == 0:
        yield ()
    elif max_parts:
        for part in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (part, *rest)
                for rest in integer_partitions(total - part, max_parts - 1, part)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise `||matrix @ x - target||` subject to x >= 0, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than `matrix` has rows, so rounding it introduces little error.
    """
    support, coeffs = np.empty(0, int), np.empty(0)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, support] @ coeffs) @ matrix
        neg_gradient[support] = 0
        if neg_gradient.max() <= tolerance:
            break
        support = np.append(support, neg_gradient.argmax())
        coeffs = np.append(coeffs, 0)
        while True:
            columns = matrix[:, support]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(support)), target @ columns
            )
            if (unconstrained >= 0).all():
                coeffs = unconstrained
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop its column.
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            coeffs = np.maximum(coeffs + steps.min() * (unconstrained - coeffs), 0)
            support = np.delete(support, infeasible[steps.argmin()])
            coeffs = np.delete(coeffs, infeasible[steps.argmin()])
    solution = np.zeros(matrix.shape[1])
    solution[support] = coeffs
    return solution


def _allocate_chunks(
    remaining: np.ndarray, length_ranges: list[range], window: int, max_repeats: int
) -> PackingStrategy | None:
    """Build a strategy from the longest chunk that fits each length range, then fill the free space greedily.

    Subtracts the allocated chunks from the `remaining` histogram in place. Returns None if a range has no such chunk.
    """
    trial_counts, lengths = remaining.copy(), []
    for length_range in length_ranges:
        available = np.flatnonzero(
            trial_counts[
                length_range.start : min(length_range.stop, window - sum(lengths) + 1)
            ]
        )
        if len(available) == 0:
            return None
        lengths.append(length_range[available[-1]])
        trial_counts[lengths[-1]] -= 1
    free_space = window - sum(lengths)
    while len(available := np.flatnonzero(trial_counts[: free_space + 1])):
        lengths.append(int(available[-1]))
        trial_counts[lengths[-1]] -= 1
        free_space -= lengths[-1]
    repeats = min(
        max_repeats,
        *(
            int(remaining[length]) // count
            for length, count in Counter(lengths).items()
        ),
    )
    remaining -= repeats * (remaining - trial_counts)
    return PackingStrategy(tuple(lengths), repeats)


def solve_packing_strategies(
    remaining: np.ndarray, depth: int = DEPTH
) -> Iterator[PackingStrategy]:
    """Yield strategies from the rounded NNLS solution, capped by the available chunks. Updates `remaining` in place."""
    window = len(remaining) - 1
    n_bins = min(window, LENGTH_CLASSES)
    bin_edges = np.arange(n_bins + 1) * window // n_bins + 1
    bin_counts = np.add.reduceat(remaining, bin_edges[:-1])
    candidates = integer_partitions(n_bins, depth, n_bins)
    combinations = [
        parts for parts in candidates if bin_counts[np.array(parts) - 1].all()
    ]
    if not combinations:
        return
    matrix = np.array(
        [np.bincount(parts, minlength=n_bins + 1)[1:] for parts in combinations], float
    ).T
    for parts, repeats_left in zip(
        combinations,
        np.rint(non_negative_least_squares(matrix, bin_counts)).astype(int).tolist(),
    ):
        length_ranges = [range(bin_edges[part - 1], bin_edges[part]) for part in parts]
        while repeats_left and (
            strategy := _allocate_chunks(remaining, length_ranges, window, repeats_left)
        ):
            repeats_left -= strategy.repeats
            yield strategy


def plan_packing(histogram: np.ndarray, depth: int = DEPTH) -> list[PackingStrategy]:
    """Return strategies that pack exactly `histogram[n]` chunks of each length n from 1 to the window size.

    The window size is the histogram's last index. Chunks left over by the rounded solution are packed
    greedily, longest first, with no depth limit.
    """
    remaining = histogram.astype(np.int64)
    strategies = list(solve_packing_strategies(remaining, depth))
    while remaining.any():
        strategies.append(
            _allocate_chunks(remaining, [], len(remaining) - 1, int(remaining.max()))
        )
    return strategies
