"""Best-fit decreasing bin packing over a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are bins with equal free space. Processing both as contiguous
ranges produces the same bins as packing each chunk individually, with time and memory that depend only on
the bin capacity. A corpus of any size can therefore be packed globally rather than per shard.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for chunks of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Chunks fill consecutive bins from ``first_bin``, with ``per_bin`` in each, starting at token offset ``filled``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of bins indexed by free space, using a segment tree that tracks the maximum in each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

    def put(self, free_space: int, bins: range) -> None:
        """Add a range of ``bins`` that each have ``free_space`` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that still fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[Placement], int]:
    """Pack a histogram of chunk lengths into bins, returning the placements and the number of bins used.

    The number of placements is bounded because each length adds at most three bin ranges, and a bin holds
    fewer than sqrt(2 * capacity) distinct lengths.
    """
    open_bins = OpenBins(capacity)
    placements = []
    num_bins = 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(num_bins, num_bins + num_remaining),
            )
            # A bin that just received a chunk remains the best fit until the next chunk no longer fits.
            per_bin = min(free_space // length, num_remaining)
            used_bins = bins[: num_remaining // per_bin]
            end_rank = num_placed + per_bin * len(used_bins)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    end_rank,
                    used_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.put(free_space - per_bin * length, used_bins)
            if best_fit:
                open_bins.put(free_space, bins[len(used_bins) :])
            num_placed = end_rank
            num_bins = max(num_bins, used_bins.stop)
    return placements, num_bins
