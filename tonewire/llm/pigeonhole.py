"""Executor-side partition signatures for an exact Jaccard similarity join, based on Deng, Li, Wen and Feng.

Tokens are hash-partitioned into segments. If two sets differ in at most ``h`` tokens and one of them allocates
``h + 1`` probe units across its segments, then they match exactly in a segment with one unit, or differ by at most
one token in a segment with two. Each set is indexed by its subset in each segment and by the one-token deletions of
those subsets, so both cases are lookups. Each set allocates its units to minimise candidates from other groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tonewire.llm import arrays

# Longer posting lists are hash-partitioned into parts of about this size.
_ENTRIES_PER_PART = 1024

# The ``spare`` value that marks an unallocated probe unit.
_UNUSED_SENTINEL = -(1 << 62)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold evaluated with integer arithmetic on arrays or columns.

    Two sets match if ``cost * (symmetric difference size) <= allowance * (size + other size)``. A token unique to one
    set in the corpus is a difference in every pair, so its cost is subtracted up front. The remainder is the set's
    slack: two sets match if their combined slack covers the cost of the differences in their non-unique tokens.
    """

    similarity: Fraction

    @property
    def cost(self) -> int:
        return self.similarity.denominator + self.similarity.numerator

    @property
    def allowance(self) -> int:
        return self.similarity.denominator - self.similarity.numerator

    def slack(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        return self.allowance * sizes - self.cost * (sizes - shared_counts)

    def units(self, slack: np.ndarray) -> np.ndarray:
        """Return the probe units needed to find all matches with no more slack. Other matches probe for this set."""
        return np.maximum(2 * slack // self.cost + 1, 0)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.similarity.numerator // self.similarity.denominator)

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return the segment count at which a band's largest set leaves a quarter of the available units unused."""
        max_sizes = (
            ((2 << bands) - 1)
            * self.similarity.denominator
            // self.similarity.numerator
        )
        return -(-2 * self.units(self.slack(max_sizes, max_sizes)) // 3)


class SignatureGenerator:
    """Generates segment-subset and one-deletion signatures for ``(group, bundle, size, slack, tokens)`` rows.

    Set sizes are bucketed into power-of-two bands, each with its own segments. A pair is found in the band of its
    smaller set, so each set belongs to every band from that of its smallest possible match up to its own.
    """

    def __init__(self, sets: pa.Table, threshold: JaccardThreshold) -> None:
        self.sets, self.threshold = sets, threshold
        tokens, offsets = arrays.unpack(sets["tokens"], np.uint64)
        sizes = sets["size"].to_numpy()
        min_bands = _size_band(threshold.least_overlap(sizes))
        band_counts = _size_band(sizes) - min_bands + 1
        self.set_of_member = arrays.owners(arrays.lengths_to_offsets(band_counts))
        bands = arrays.ranges(min_bands, band_counts)

        token_counts = np.diff(offsets)[self.set_of_member]
        segment_counts = threshold.segments(bands)
        tokens = tokens[arrays.ranges(offsets[self.set_of_member], token_counts)]
        self.member_offsets = arrays.lengths_to_offsets(segment_counts)
        local_segments = arrays.hash_range(
            tokens, np.repeat(segment_counts, token_counts)
        )
        self.segment_of_token = (
            np.repeat(self.member_offsets[:-1], token_counts) + local_segments
        )
        self.segment_offsets = arrays.lengths_to_offsets(
            np.bincount(self.segment_of_token, minlength=segment_counts.sum())
        )

        segment_salts = arrays.mix64(arrays.ranges(bands << 40, segment_counts))
        sums = segment_salts + arrays.list_sums(tokens, self.segment_offsets)
        self.subsets, self.deletions = arrays.mix64(sums), arrays.mix64(
            sums[self.segment_of_token] - tokens
        )

    def weighted_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the global then the group-scoped signatures, with one-hot ``(subset, deletion)`` weights."""
        group_salts = arrays.mix64(~self.sets["group"].to_numpy())[self.set_of_member][
            arrays.owners(self.member_offsets)
        ]
        key_arrays = (
            self.subsets,
            self.deletions,
            self.subsets + group_salts,
            self.deletions + group_salts[self.segment_of_token],
        )
        is_subset = np.repeat(
            [True, False, True, False], [len(keys) for keys in key_arrays]
        )
        return np.concatenate(key_arrays), np.stack([is_subset, ~is_subset], axis=1)

    def entries(self, totals: np.ndarray) -> pa.Table:
        """Return which bundle ``probes`` or is ``indexed`` in each posting ``list``, given the weighted key totals.

        Each signature has two posting lists: the sets that have it as a subset, and those that have it as a deletion.
        Only sets from other groups count towards a list's cost, and entries with no such candidates are dropped. A
        bundle's ``sets`` all belong to one group and share one entry per list, which holds their maximum ``slack``.
        ``spare`` is the slack remaining if each of the probing set's lower-cost units finds a difference.
        """
        global_counts, group_counts = totals.reshape(2, -1, 2)
        (num_equal, num_larger), (num_smaller, _) = (
            part.T
            for part in np.split(global_counts - group_counts, [len(self.subsets)])
        )
        first_spare, second_spare = self._allocate(
            num_equal, num_larger + arrays.list_sums(num_smaller, self.segment_offsets)
        ).T
        segments = np.arange(len(first_spare))
        token_segments = self.segment_of_token
        subset_freqs, deletion_freqs = np.split(
            global_counts.sum(axis=1), [len(self.subsets)]
        )
        roles = (
            (
                self.subsets,
                segments,
                subset_freqs,
                num_equal + num_larger > 0,
                np.where(num_equal > 0, first_spare, _UNUSED_SENTINEL),
            ),
            (
                ~self.deletions,
                token_segments,
                deletion_freqs,
                num_smaller > 0,
                _UNUSED_SENTINEL,
            ),
            (
                self.deletions,
                token_segments,
                deletion_freqs,
                False,
                np.where(
                    num_smaller > 0, second_spare[token_segments], _UNUSED_SENTINEL
                ),
            ),
            (
                ~self.subsets,
                segments,
                subset_freqs,
                False,
                np.where(num_larger > 0, second_spare, _UNUSED_SENTINEL),
            ),
        )
        active_entries = (
            [
                column[role[3] | (role[4] > _UNUSED_SENTINEL)]
                for column in np.broadcast_arrays(*role)
            ]
            for role in roles
        )
        return self._by_bundle(*map(np.concatenate, zip(*active_entries)))

    def _allocate(
        self, first_costs: np.ndarray, second_costs: np.ndarray
    ) -> np.ndarray:
        """Select each member's lowest-cost units; return the spare slack at each segment's first and second unit."""
        costs = np.stack(
            [first_costs, np.maximum(first_costs, second_costs)], axis=1
        ).ravel()
        members = arrays.owners(2 * self.member_offsets)
        ranks = np.empty_like(costs)
        ranks[np.lexsort([costs, members])] = arrays.ranges(
            0, 2 * np.diff(self.member_offsets)
        )
        slack = self.sets["slack"].to_numpy()[self.set_of_member[members]]
        spare = np.where(
            ranks < self.threshold.units(slack),
            slack - self.threshold.cost * ranks,
            _UNUSED_SENTINEL,
        )
        return spare.reshape(-1, 2)

    def _by_bundle(
        self,
        list_keys: np.ndarray,
        segments: np.ndarray,
        freqs: np.ndarray,
        is_indexed: np.ndarray,
        spare: np.ndarray,
    ) -> pa.Table:
        bundles = self.sets["bundle"].to_numpy()
        slack = self.sets["slack"].to_numpy()
        _, bundle_indices, bundle_sizes = np.unique(
            bundles, return_inverse=True, return_counts=True
        )
        set_indices = self.set_of_member[arrays.owners(self.member_offsets)[segments]]
        entry_hashes = arrays.mix64(list_keys + arrays.mix64(bundles)[set_indices])
        order = arrays.argsort_hashes(entry_hashes)
        starts = arrays.run_offsets(entry_hashes[order])[:-1]
        first_indices = order[starts]
        spare = np.maximum.reduceat(spare[order], starts)
        return pa.table(
            {
                "list": list_keys[first_indices].view(np.int64),
                "part": arrays.hash_range(
                    entry_hashes[first_indices],
                    freqs[first_indices] // _ENTRIES_PER_PART + 1,
                ),
                "group": self.sets["group"].take(set_indices[first_indices]),
                "bundle": bundles[set_indices[first_indices]],
                "sets": bundle_sizes[bundle_indices[set_indices[first_indices]]],
                "slack": np.maximum.reduceat(slack[set_indices[order]], starts),
                "spare": spare,
                "probes": spare > _UNUSED_SENTINEL,
                "indexed": np.logical_or.reduceat(is_indexed[order], starts),
            }
        )


class TokenSetMatrix:
    """A token-by-set incidence matrix built from ``(slack, tokens)`` rows, for exact comparisons."""

    def __init__(self, sets: pa.Table, threshold: JaccardThreshold) -> None:
        tokens, offsets = arrays.unpack(sets["tokens"], np.uint64)
        self.tokens, token_indices = arrays.distinct(tokens)
        self.holds = np.zeros((len(self.tokens) + 1, len(sets)), np.uint8)
        self.holds[token_indices, arrays.owners(offsets)] = 1
        self.cost = threshold.cost
        self.balance = sets["slack"].to_numpy() - threshold.cost * np.diff(offsets)

    def overlaps(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return intersection sizes, with one row per input set and one column per set in this bundle."""
        token_indices = np.searchsorted(self.tokens, tokens)
        token_indices[self.tokens.take(token_indices, mode="clip") != tokens] = len(
            self.tokens
        )
        return np.add.reduceat(
            self.holds[token_indices], offsets[:-1], dtype=np.int32
        ).astype(np.int64)

    def links_to(self, candidates: pa.Table) -> bool:
        """Return whether any set in this matrix meets the Jaccard threshold with any candidate set."""
        tokens, offsets = arrays.unpack(candidates["tokens"], np.uint64)
        balance = candidates["slack"].to_numpy() - self.cost * np.diff(offsets)
        return bool(
            (
                np.add.outer(balance, self.balance)
                + 2 * self.cost * self.overlaps(tokens, offsets)
                >= 0
            ).any()
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
