"""Minimum bin slack packing over a histogram of sequence lengths.

Windows (bins) are filled one pattern at a time. The longest remaining sequence is placed first, and
a subset-sum over the other remaining lengths minimizes the unused capacity. The pattern is then
repeated until one of its lengths runs out. The running time depends on the capacity and only
logarithmically on the number of sequences.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns one segment from each of `count` equal-length sequences to consecutive windows.

    The sequences have original length `whole` and are indexed from `first`. From each, the `length` tokens
    after the first `skip` are placed at `offset` in one window, starting with window index `window`.
    """

    whole: int
    first: int
    count: int
    skip: int
    length: int
    window: int
    offset: int


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the count of each length that maximizes the total within `capacity`, preferring longer lengths.

    Bit s of the bitset is set if a sum of s is reachable with the lengths processed so far.
    Backtracking through the bitsets recovers the counts.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= reachable << group_size * length & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Pack all sequences in a length histogram into windows indexed from 0.

    If the best pattern leaves more than `max_slack` tokens unused, one more sequence is split to fill
    the window, and its remainder is returned to the inventory.
    """
    inventory = _PieceInventory(histogram)
    placements = []
    window = 0
    while inventory.counts:
        longest = Counter([max(inventory.counts)])
        pattern = longest + solve_subset_sum(
            inventory.counts - longest, capacity - max(longest)
        )
        slots = [
            (length, length) for length in sorted(pattern.elements(), reverse=True)
        ]
        slack = capacity - sum(pattern.elements())
        remaining_counts = inventory.counts - pattern
        if slack > max_slack and remaining_counts:
            slots.append((max(remaining_counts), slack))
            pattern[max(remaining_counts)] += 1

        repeats = min(
            inventory.counts[length] // count for length, count in pattern.items()
        )
        offset = 0
        for length, segment_length in slots:
            placements.extend(
                inventory.place(length, segment_length, repeats, window, offset)
            )
            offset += segment_length
        window += repeats
    return placements


class _PieceInventory:
    """Unplaced sequences by remaining length, stored as index ranges `(original_length, first_index, count)`."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self._lots = defaultdict(
            deque,
            {
                length: deque([(length, 0, count)])
                for length, count in self.counts.items()
            },
        )

    def place(
        self,
        length: int,
        segment_length: int,
        num_sequences: int,
        window: int,
        offset: int,
    ) -> Iterator[Placement]:
        """Place the next `segment_length` tokens of `num_sequences` sequences with `length` tokens remaining."""
        self.counts[length] -= num_sequences
        if not self.counts[length]:
            del self.counts[length]
        while num_sequences:
            original_length, first_index, count = self._lots[length].popleft()
            num_placed = min(count, num_sequences)
            if num_placed < count:
                self._lots[length].appendleft(
                    (original_length, first_index + num_placed, count - num_placed)
                )
            if segment_length < length:
                self._lots[length - segment_length].append(
                    (original_length, first_index, num_placed)
                )
                self.counts[length - segment_length] += num_placed
            yield Placement(
                original_length,
                first_index,
                num_placed,
                original_length - length,
                segment_length,
                window,
                offset,
            )
            window = window + num_placed
            num_sequences = num_sequences - num_placed
