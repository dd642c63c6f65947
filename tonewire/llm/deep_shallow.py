"""Deep-shallow suffix sorting, after Manzini and Ferragina, for use inside tasks.

Multikey quicksort orders the suffixes by their first bytes. Those still tied at a shallow depth share long
prefixes, on which quicksort makes no progress, so each such group is ordered by a blind trie, which skips to the
bytes at which its members differ. Both steps advance all open groups at once, as NumPy arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tonewire.llm import arrays

# A key holds seven bytes of a suffix and, in its last byte, how many of them the suffix really has.
_KEY_BYTES = 7
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)
_POWERS_OF_256 = np.array([1 << 8 * count for count in range(8)], np.uint64)
_INT32_MAX = np.iinfo(np.int32).max


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = 14,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:start + length]`` inside each bucket, given by its offsets.

    Returns the suffix array, as indexes into ``starts``, and the offsets of its runs of equal strings.
    ``data`` must go on for eight bytes after the last string.
    """
    sorter = _SuffixSorter(data, starts, lengths)
    sizes = np.diff(buckets)
    groups = _SuffixGroups(
        np.arange(len(starts)), sizes, buckets[:-1], np.zeros_like(sizes)
    )
    sorter.blind_tries(
        sorter.multikey_quicksort(sorter.settle(groups, sizes < 2), shallow_depth)
    )
    return sorter.order, np.flatnonzero(sorter.is_bound)


class _SuffixGroups(NamedTuple):
    """Group ``g`` has ``sizes[g]`` members that agree in ``depths[g]`` bytes and belong at ``slots[g]`` onward."""

    members: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    depths: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.sizes)[:-1]

    def each(self, values: np.ndarray) -> np.ndarray:
        """A value of each group, for each of its members."""
        return np.repeat(values, self.sizes)

    def only(self, chosen: np.ndarray) -> _SuffixGroups:
        return _SuffixGroups(
            self.members[self.each(chosen)],
            self.sizes[chosen],
            self.slots[chosen],
            self.depths[chosen],
        )


class _SuffixSorter:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.order = np.empty(len(starts), np.int64)
        self.is_bound = np.arange(len(starts) + 1) == len(starts)

    def settle(self, groups: _SuffixGroups, finished: np.ndarray) -> _SuffixGroups:
        """Write the finished groups into the suffix array and return the others."""
        done = groups.only(finished)
        self.order[arrays.ranges(done.slots, done.sizes)] = done.members
        self.is_bound[done.slots] = True
        return groups.only(~finished)

    def multikey_quicksort(
        self, groups: _SuffixGroups, shallow_depth: int
    ) -> _SuffixGroups:
        """Split around pivots into lower, equal and higher keys; return the groups tied at the shallow depth."""
        pivot_draws = np.random.default_rng(0)
        deep = [groups.only(groups.sizes < 0)]
        keys = self._keys(groups.members, 0)
        while len(groups.sizes):
            firsts = groups.firsts
            pivots = groups.each(keys[firsts + pivot_draws.integers(groups.sizes)])
            sides = keys < pivots, keys == pivots, keys > pivots
            lower, equal = (np.add.reduceat(side, firsts) for side in sides[:2])
            moved = np.concatenate([np.flatnonzero(side) for side in sides])
            members = groups.members[moved]
            keys = keys[moved]
            deeper = groups.depths + _KEY_BYTES
            middle = slice(lower.sum(), lower.sum() + equal.sum())
            keys[middle] = self._keys(members[middle], np.repeat(deeper, equal))
            groups = _SuffixGroups(
                members,
                np.concatenate([lower, equal, groups.sizes - lower - equal]),
                np.concatenate(
                    [groups.slots, groups.slots + lower, groups.slots + lower + equal]
                ),
                np.concatenate([groups.depths, deeper, groups.depths]),
            )
            is_open = (groups.sizes > 1) & (groups.depths < shallow_depth)
            leaving = groups.only(~is_open & (groups.sizes > 0))
            deep.append(self.settle(leaving, leaving.sizes == 1))
            keys = keys[groups.each(is_open)]
            groups = groups.only(is_open)
        return _SuffixGroups(*map(np.concatenate, zip(*deep)))

    def blind_tries(self, nodes: _SuffixGroups) -> None:
        """Grow a trie from each group, one level of nodes at a time, and write its leaves from left to right.

        A node holds only the depth at which its members first differ, and has a child for each byte there.
        """
        while len(nodes.sizes):
            firsts = nodes.firsts
            forks = self._first_difference(
                nodes.members,
                nodes.each(nodes.members[firsts]),
                nodes.each(nodes.depths),
            )
            nodes = nodes._replace(depths=np.minimum.reduceat(forks, firsts))
            nodes = self.settle(nodes, nodes.depths == _INT32_MAX)

            depths = nodes.each(nodes.depths)
            parents = nodes.each(np.arange(len(nodes.sizes)))
            labels = self.data[self.starts[nodes.members] + depths].astype(np.int64) + 1
            edges = parents << 9 | np.where(
                depths < self.lengths[nodes.members], labels, 0
            )
            by_edge = np.argsort(edges, kind="stable")
            bounds = arrays.run_offsets(edges[by_edge])
            slots = arrays.ranges(nodes.slots, nodes.sizes)
            children = _SuffixGroups(
                nodes.members[by_edge],
                np.diff(bounds),
                slots[bounds[:-1]],
                depths[bounds[:-1]],
            )
            nodes = self.settle(children, children.sizes == 1)

    def _first_difference(
        self, these: np.ndarray, those: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Where each pair of strings, equal up to ``depths``, first differs."""
        found = np.full(len(these), _INT32_MAX)
        pairs = np.flatnonzero(these != those)
        depths = depths[pairs]
        while len(pairs):
            ours = self._keys(these[pairs], depths)
            theirs = self._keys(those[pairs], depths)
            present = np.minimum(ours & 0xFF, theirs & 0xFF).view(np.int64)
            differ = np.flatnonzero(ours != theirs)
            agreeing = 8 - np.searchsorted(
                _POWERS_OF_256, ours[differ] ^ theirs[differ], side="right"
            )
            found[pairs[differ]] = depths[differ] + np.minimum(
                agreeing, present[differ]
            )
            onward = (ours == theirs) & (present == _KEY_BYTES)
            pairs = pairs[onward]
            depths = depths[onward] + _KEY_BYTES
        return found

    def _keys(self, members: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        lengths = self.lengths[members]
        depths = np.minimum(depths, lengths)
        present = np.minimum(lengths - depths, _KEY_BYTES)
        following = arrays.sliding_uint64_view(self.data)[
            self.starts[members] + depths
        ].byteswap(inplace=True)
        return following & _PREFIX_MASKS[present] | present.view(np.uint64)
