"""Plan how to pack pieces into sequences, using only the histogram of their lengths.

The histogram has one bin per possible length, so planning cost is independent of corpus size. The
method follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The contents of one sequence, as ordered (piece length, piece count) pairs.
Layout = tuple[tuple[int, int], ...]

_MAX_PATTERNS = 400_000
_FIT_ITERATIONS = 60


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate the combinations of up to three observed lengths that fill a sequence exactly.

    A length of 0 means no piece. The number of patterns is quadratic in the capacity, so triples
    are subsampled for large capacities.
    """
    capacity = len(histogram) - 1
    is_observed = np.concatenate([[True], histogram[1:] > 0])
    stride = math.ceil(capacity**2 / 12 / _MAX_PATTERNS)
    patterns = []
    for shortest in np.flatnonzero(is_observed[: capacity // 3 + 1]):
        middle = np.arange(
            shortest, (capacity - shortest) // 2 + 1, stride if shortest else 1
        )
        lengths = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(lengths[:, is_observed[lengths].all(axis=0)])
    return np.concatenate(patterns, axis=1)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a repeat count per pattern to the histogram by non-negative least squares.

    Each squared error is divided by its bin count, so that one very common length does not
    dominate. The multiplicative updates (Lee and Seung, 2001) reduce the error and preserve
    non-negativity.
    """
    bin_counts = np.maximum(histogram, 1)
    pieces_per_pattern = (patterns > 0).sum(axis=0)
    repeats = np.ones(patterns.shape[1])
    for _ in range(_FIT_ITERATIONS):
        usage_ratios = (
            sum(np.bincount(lengths, repeats, len(bin_counts)) for lengths in patterns)
            / bin_counts
        )
        usage_ratios[0] = 0
        repeats *= pieces_per_pattern / usage_ratios[patterns].sum(axis=0)
    return repeats


def _allocate_patterns(remaining: list[int]) -> Iterator[tuple[int, Layout]]:
    """Yield ``(count, layout)`` pairs, subtracting their pieces from ``remaining`` in place.

    The fitted repeat counts are rounded cumulatively, so fractions carry over to the next pattern.
    """
    histogram = np.array(remaining)
    patterns = enumerate_full_patterns(histogram)
    repeats = np.diff(
        np.rint(np.cumsum(fit_pattern_counts(patterns, histogram))), prepend=0
    ).astype(int)
    for pattern, target_count in zip(
        patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        layout = tuple(
            (size, pattern.count(size)) for size in dict.fromkeys(pattern) if size
        )
        if count := min(
            target_count,
            *(remaining[length] // per_sequence for length, per_sequence in layout),
        ):
            for length, per_sequence in layout:
                remaining[length] -= count * per_sequence
            yield count, layout


def best_fit_decreasing(histogram: list[int]) -> list[tuple[int, Layout]]:
    """Run best-fit decreasing bin packing, filling all sequences with the same layout at once."""
    capacity = len(histogram) - 1
    open_bins = [(capacity, sum(histogram), ())]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, count, layout = open_bins.pop(bisect_left(open_bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                open_bins,
                (
                    free_space - per_sequence * length,
                    n_filled,
                    (*layout, (length, per_sequence)),
                ),
            )
            if n_filled < count:
                insort(open_bins, (free_space, count - n_filled, layout))
            remaining -= n_filled * per_sequence
    return [(count, layout) for _, count, layout in open_bins if layout]


@dataclass(frozen=True)
class PackingPlan:
    """A packing stored as runs of equal-length pieces at the same offset in consecutive sequences.

    Pieces are indexed in order of length, and ``starts`` holds the first piece index of each run.
    """

    starts: np.ndarray
    runs: np.ndarray
    n_sequences: int

    @classmethod
    def of(cls, histogram: np.ndarray) -> "PackingPlan":
        """Build a plan for ``histogram[n]`` pieces of each length n from 1 to the capacity."""
        remaining = histogram.tolist()
        layouts = list(_allocate_patterns(remaining))
        runs, n_sequences = [], 0
        for count, layout in layouts + best_fit_decreasing(remaining):
            offset = 0
            for length, per_sequence in layout:
                runs.append((length, per_sequence, count, n_sequences, offset))
                offset += length * per_sequence
            n_sequences += count
        runs = np.array(runs, np.int64).reshape(-1, 5)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        run_sizes = runs[:, 1] * runs[:, 2]
        return cls(np.cumsum(run_sizes) - run_sizes, runs, n_sequences)

    def place(self, piece_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and the offset within that sequence for each piece index."""
        run_index = np.searchsorted(self.starts, piece_indices, "right") - 1
        length, per_sequence, _, first_sequence, offset = self.runs[run_index].T
        sequence_in_run, n_preceding = np.divmod(
            piece_indices - self.starts[run_index], per_sequence
        )
        return first_sequence + sequence_in_run, offset + n_preceding * length
