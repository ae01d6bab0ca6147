"""Batched suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

Phase 1 groups suffixes by their longest Lyndon prefix, from the highest group down. Phase 2 sorts each group, from
the lowest up, by the suffixes that follow those prefixes. The algorithm needs no alphabet renaming or recursion.

Groups within a block must be processed sequentially, so the work is vectorized across blocks: each step takes the
next group of every block and handles all their members in a few array operations.
"""

from __future__ import annotations

import numpy as np

from hailgrid.llm.batches import concat_ranges, run_lengths, run_starts

END = 0
_SYMBOL_BITS = 9


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all blocks, as positions in ``symbols``.

    Symbols must be below 512. Each block must end with the ``END`` sentinel, which may not occur elsewhere.
    """
    ends = (symbols == END).nonzero()[0]
    lengths = np.diff(ends, prepend=-1)
    radix = int(lengths.max(initial=0)) + 1
    if len(symbols) * radix * radix >= 1 << 62:
        raise ValueError("The blocks are too long to be sorted together")
    groups = _Groups(np.arange(len(ends)).repeat(lengths) << _SYMBOL_BITS | symbols)
    steps = _group_by_lyndon_prefix(
        symbols, groups, highest=ends, lowest=ends - lengths + 1
    )

    rank = groups.group_of
    for members, repeats, successors, slots in reversed(steps):
        # The suffix after a run of the group's prefix is smaller than the prefix, so fewer repeats sort first.
        order = (
            (rank[members].astype(np.int64) * radix + repeats) * radix
            + rank[successors]
        ).argsort()
        rank[members[order]] = slots
    positions = np.empty_like(rank)
    positions[rank] = np.arange(len(rank))
    return positions


def _group_by_lyndon_prefix(
    symbols: np.ndarray, groups: _Groups, highest: np.ndarray, lowest: np.ndarray
) -> list[np.ndarray]:
    """Refine the groups until all suffixes in a group share the same Lyndon prefix.

    Unprocessed positions form a doubly linked list. All other positions are in higher groups, so the list gives the
    previous smaller suffix of each run of members. That suffix's prefix is then extended by the run.

    Returns, for each step that left ties: its members, the number of prefix repeats from each member to the end of
    its run, the position after that run, and the suffix array slots that the members share.
    """
    prev_pos = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    steps = []
    while True:
        is_active = highest > lowest
        highest = highest[is_active]
        lowest = lowest[is_active]
        if not len(highest):
            return steps
        current = groups.ending_at[highest].astype(np.intp)
        members, member_groups = groups.members(current)

        prev_smaller = prev_pos[members].astype(np.intp)
        starts = (groups.group_of[prev_smaller] != member_groups).nonzero()[0]
        lengths = run_lengths(starts, len(members))
        ends = starts + lengths
        prev_smaller = prev_smaller[starts]
        successors = next_pos[members[ends - 1]]
        next_pos[prev_smaller], prev_pos[successors] = successors, prev_smaller
        if len(members) > len(current):
            repeats = ends.repeat(lengths) - np.arange(len(members))
            slots = concat_ranges(current, highest - current + 1)
            steps.append(
                np.array(
                    [members, repeats, successors.repeat(lengths), slots], np.int32
                )
            )

        in_block = symbols[prev_smaller] != END
        groups.promote(prev_smaller[in_block], lengths[in_block])
        highest = current - 1


class _Groups:
    """Ordered groups of positions. Each group covers a range of suffix array slots and uses the first as its ID.

    A group's member list is written in text order when the group is created. Deletion is lazy: members that move to
    another group stay in the list and are skipped on read, which avoids shifting the other entries.
    """

    def __init__(self, keys: np.ndarray):
        count = len(keys)
        order = np.sort(keys * count + np.arange(count)) % max(count, 1)
        self.group_of, self.ending_at, self._size, self._list_start, self._list_size = (
            np.zeros((5, count), np.int32)
        )
        # Each position has one initial entry and causes at most one other position to be appended again.
        self._lists = np.empty(2 * count, np.int32)
        self._listed = 0
        starts = run_starts(keys[order])
        self._add(starts, order, starts, run_lengths(starts, count))

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in the given groups and the group ID of each position."""
        sizes = self._list_size[group_ids]
        positions = self._lists[
            concat_ranges(self._list_start[group_ids], sizes)
        ].astype(np.intp)
        current_ids = self.group_of[positions]
        is_member = current_ids == group_ids.repeat(sizes)
        return positions[is_member], current_ids[is_member]

    def promote(self, positions: np.ndarray, levels: np.ndarray) -> None:
        """Move positions to new groups at the end of their old group's slots, one per level in ascending order."""
        keys = self.group_of[positions].astype(np.int64) << 32 | levels
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts = run_starts(keys)
        sizes = run_lengths(starts, len(keys))
        old_ids = keys[starts] >> 32
        old_ends = old_ids + self._size[old_ids]
        new_ids = old_ends - (keys.searchsorted(old_ids + 1 << 32) - starts)

        first_new = run_starts(old_ids)
        old_ids, n_remaining = old_ids[first_new], (new_ids - old_ids)[first_new]
        self._size[old_ids] = n_remaining
        is_nonempty = n_remaining > 0
        self.ending_at[(old_ids + n_remaining - 1)[is_nonempty]] = old_ids[is_nonempty]
        self._add(new_ids, positions[order], starts, sizes)

    def _add(
        self,
        group_ids: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group_of[positions] = group_ids.repeat(sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._list_size[group_ids] = sizes
        self._list_start[group_ids] = self._listed + starts
        self._lists[self._listed : self._listed + len(positions)] = positions
        self._listed += len(positions)
