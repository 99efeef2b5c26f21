"""Suffix array construction by greedy grouping (Baier, "Linear-time suffix sorting", 2016).

Phase one sorts the suffixes into groups that share their longest Lyndon prefix. It starts by grouping
on the first byte and processes the groups in descending order: each finished group's prefix is appended
to the prefixes of its members' previous smaller suffixes, which moves those up within their own groups.
Phase two processes the groups in ascending order and sorts each one by the ranks of the smaller
suffixes that follow the shared prefix. The algorithm needs no lexicographic renaming or recursion.

Adjacent groups that are independent of each other are processed in a single vectorized step.
"""

from collections.abc import Iterator

import numpy as np

from attrition.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    run_lengths,
    run_starts,
)

# Min and max number of slots scanned for independent groups per step. The upper bound keeps sort keys within 64 bits.
_LOOKAHEAD_BOUNDS = (64, 1 << 15)
_SMALL_GROUP, _SMALL_STRETCH = 24, 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    groups = LyndonGroups(data)
    groups.refine()
    return groups.emit()


def equal_prefix_runs(
    data: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the start index of each run of sorted suffixes that share their first `prefix_length` bytes.

    Every suffix must be at least `prefix_length` bytes long.
    """
    words = sliding_uint64_view(data)
    first_words = words[suffixes]
    match_idx = np.flatnonzero(first_words[1:] == first_words[:-1])
    for offset in (*range(8, prefix_length - 8, 8), prefix_length - 8):
        match_idx = match_idx[
            words[suffixes[match_idx] + offset]
            == words[suffixes[match_idx + 1] + offset]
        ]
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[match_idx + 1] = False
    return np.flatnonzero(is_run_start)


class LyndonGroups:
    """Groups of suffixes, each occupying consecutive suffix array slots and identified by its first slot.

    Slot 0 holds the empty suffix, which sorts first and is the sentinel at both ends of the linked list.
    """

    def __init__(self, data: np.ndarray):
        self.count = len(data) + 1
        positions = np.arange(self.count, dtype=np.int32)
        byte_counts = np.bincount(data, minlength=256)
        first_slots = lengths_to_offsets(byte_counts)[:-1] + 1

        self.order = np.append(len(data), np.argsort(data, kind="stable")).astype(
            np.int32
        )
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = np.append(first_slots[data], 0).astype(np.int32)
        self.size = np.ones_like(positions)
        self.size[first_slots[byte_counts > 0]] = byte_counts[byte_counts > 0]

        # Doubly linked list of unfinished suffixes. Once a suffix is finished, it consists of
        # `repeats` copies of its Lyndon prefix followed by the smaller suffix `after`.
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.repeats = np.ones_like(positions)
        self._views = list(
            map(
                memoryview,
                (self.order, self.slot, self.group, self.size, self.before, self.after),
            )
        )

    def refine(self) -> None:
        """Run phase one: finish all groups in descending lexicographic order."""
        for start, members in self._descending():
            groups = self.group[members]
            prev_smaller = self.before[members].astype(np.intp)
            # A run of consecutive members shares the previous smaller suffix of its first member.
            heads = (self.group[prev_smaller] != groups).nonzero()[0]
            lengths = run_lengths(heads, len(members))
            parents = prev_smaller[heads]
            successors = self.after[members[heads + lengths - 1]]
            self.after[parents], self.before[successors] = successors, parents
            if len(heads) < len(members):
                self.after[members] = successors.repeat(lengths)
                self.repeats[members] = (heads + lengths).repeat(lengths) - np.arange(
                    len(members)
                )
            self._move_up(
                parents, (groups[heads] - start) * (len(members) + 1) + lengths
            )

    def emit(self) -> np.ndarray:
        """Run phase two: in ascending group order, sort each group by what follows its shared prefix."""
        start, lookahead = 1, _LOOKAHEAD_BOUNDS[0]
        while start < self.count:
            end = (
                self.count
                if start + lookahead >= self.count
                else int(self.group[self.order[start + lookahead]])
            )
            members = self.order[start : max(end, start + self.size[start])].astype(
                np.intp
            )
            groups = self.group[members]
            ranks = self.slot[self.after[members]]
            is_blocked = (ranks >= start) & (self.size[groups] > 1)
            num_ready = (
                int(groups[is_blocked.argmax()]) - start
                if is_blocked.any()
                else len(members)
            )
            members = members[:num_ready]
            keys = (groups[:num_ready] - start).astype(np.int64) * (
                num_ready + 1
            ) + self.repeats[members]
            members = members[(keys * self.count + ranks[:num_ready]).argsort()]
            self.order[start : start + num_ready] = members
            self.slot[members] = np.arange(start, start + num_ready)
            start = start + num_ready
            lookahead = _next_lookahead(lookahead, num_ready)
        return self.order[1:]

    def _descending(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first slot and members of each batch of independent unfinished groups, in descending order."""
        end, lookahead = self.count, _LOOKAHEAD_BOUNDS[0]
        while end > 1:
            last_group = int(self.group[self.order[end - 1]])
            start = min(
                last_group, self._end(self.group[self.order[max(end - lookahead, 0)]])
            )
            if start < last_group:
                members = self.order[start:end].astype(np.intp)
                groups = self.group[members]
                prev_groups = self.group[self.before[members]]
                start = max(
                    start,
                    self._end(
                        (
                            np.minimum(groups, prev_groups) * (groups != prev_groups)
                        ).max()
                    ),
                )
            yield start, np.sort(self.order[start:end]).astype(np.intp)
            lookahead = _next_lookahead(lookahead, end - start)
            end = self._finish_small_groups(start)

    def _finish_small_groups(self, end: int) -> int:
        """Finish groups one at a time while they are too small to benefit from vectorization. Return the new `end`."""
        order, slot, group, size, before, after = self._views
        lower_bound = max(end - _SMALL_STRETCH, 1)
        while (
            end > lower_bound and end - (start := group[order[end - 1]]) <= _SMALL_GROUP
        ):
            members = order[start:end].tolist()
            by_parent_group = {}
            for member in members:
                by_parent_group.setdefault(group[before[member]], []).append(member)
            if start in by_parent_group:
                break
            for old_group, children in by_parent_group.items():
                size[old_group] -= len(children)
                new_group = old_group + size[old_group]
                size[new_group] = len(children)
                for target, member in enumerate(children, new_group):
                    parent = before[member]
                    successor = after[member]
                    displaced = order[target]
                    after[parent], before[successor] = successor, parent
                    order[slot[parent]], slot[displaced] = displaced, slot[parent]
                    order[target], slot[parent], group[parent] = (
                        parent,
                        target,
                        new_group,
                    )
            end = start
        return end

    def _move_up(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move suffixes to the end of their groups, creating one new group per distinct prefix extension."""
        groups = self.group[parents].astype(np.intp)
        keys = groups << 32 | extensions
        sort_idx = keys.argsort()
        parents = parents[sort_idx]
        groups = groups[sort_idx]
        keys = keys[sort_idx]

        old_starts = run_starts(groups)
        moved_counts = run_lengths(old_starts, len(parents))
        old_groups = groups[old_starts]
        self.size[old_groups] = remaining = self.size[old_groups] - moved_counts
        split_slots = (old_groups + remaining).repeat(moved_counts)
        targets = (
            split_slots + np.arange(len(parents)) - old_starts.repeat(moved_counts)
        )

        new_starts = run_starts(keys)
        self.size[targets[new_starts]] = sizes = run_lengths(new_starts, len(parents))
        self.group[parents] = targets[new_starts].repeat(sizes)

        sources = self.slot[parents]
        target_suffixes = self.order[targets]
        free_slots = sources[sources < split_slots]
        displaced = target_suffixes[self.group[target_suffixes] < split_slots]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[parents] = parents, targets

    def _end(self, group: int) -> int:
        return int(group + self.size[group])


def _next_lookahead(lookahead: int, num_processed: int) -> int:
    return min(
        max(lookahead // 2 + min(num_processed, lookahead), _LOOKAHEAD_BOUNDS[0]),
        _LOOKAHEAD_BOUNDS[1],
    )
