"""Multiprobe p-stable hashing, after Datar and others and Lv and others, for use inside tasks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tonewire.llm import arrays

# A query's own probes are the best of this many times as many perturbations that are good on average.
_SHORTLIST_FACTOR = 3


@dataclass(frozen=True)
class PStableLSH:
    """Tables that each cut several Gaussian projections into slots of one ``width``.

    Stored vectors are divided by the largest norm and lifted onto the unit sphere by one more component, and
    queries are normalised. The nearest vector is then the one with the largest inner product.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int
    largest_norm: float
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        largest_norm: float,
        tables: int,
        projections: int,
        probes: int,
    ) -> PStableLSH:
        """Draw the tables from a fixed seed. With no projections, a table is a single bucket."""
        draws = np.random.default_rng(0)
        directions = draws.standard_normal((dimensions + 1, tables, projections))
        multipliers = draws.integers(
            1 << 64, size=(tables, projections), dtype=np.uint64
        )
        perturbations = _likely_perturbations(projections, _SHORTLIST_FACTOR * probes)
        return cls(
            directions,
            draws.random((tables, projections)),
            multipliers,
            perturbations,
            probes,
            largest_norm,
        )

    @property
    def dimensions(self) -> int:
        return len(self.directions) - 1

    @property
    def tables(self) -> int:
        return len(self.shifts)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each stored vector in each table."""
        scaled = vectors / self.largest_norm
        lift = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return arrays.mix64(self._keys(np.floor(self._positions(scaled, lift))))

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """For each query and table, its own bucket and then the others, likeliest to hold a neighbour first.

        A perturbation crosses some slot boundaries. Its chance falls with the sum of their squared distances.
        """
        positions = self._positions(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        )
        slots = np.floor(positions)
        distances = np.concatenate([positions - slots, slots + 1 - positions], axis=2)
        nearest_first = np.argsort(distances, axis=2)
        crossings = np.broadcast_to(
            np.hstack([-self.multipliers, self.multipliers]), distances.shape
        )
        changes = np.take_along_axis(
            crossings, nearest_first, axis=2
        ) @ self.perturbations.astype(np.uint64)
        costs = (
            np.square(np.take_along_axis(distances, nearest_first, axis=2))
            @ self.perturbations
        )
        likeliest = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
        return arrays.mix64(
            self._keys(slots)[:, :, None]
            + np.take_along_axis(changes, likeliest, axis=2)
        )

    def tuned(
        self,
        queries: np.ndarray,
        askers: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> PStableLSH:
        """The same tables with the narrowest slots at which ``queries[askers]`` find that share of ``neighbours``."""
        narrow, wide = 2.0**-12, 2.0**8
        for _ in range(10):
            trial = replace(self, width=(narrow * wide) ** 0.5)
            found = (
                trial.probed_buckets(queries)[askers]
                == trial.buckets(neighbours)[:, :, None]
            ).any(axis=(1, 2))
            narrow, wide = (
                (narrow, trial.width)
                if found.sum() >= recall * len(found)
                else (trial.width, wide)
            )
        return replace(self, width=wide)

    def cost(self, queries: np.ndarray, vectors: np.ndarray) -> int:
        """How many inner products the queries would take among the vectors."""
        filed = np.sort(self.buckets(vectors), axis=None)
        probed = np.sort(self.probed_buckets(queries), axis=None)
        return int(
            (
                np.searchsorted(probed, filed, side="right")
                - np.searchsorted(probed, filed)
            ).sum()
        )

    def _positions(self, vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(np.column_stack([vectors, lift]), self.directions, 1)
            / self.width
            + self.shifts
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """A linear hash of the slots, so that crossing a boundary adds or subtracts one multiplier."""
        return (slots.astype(np.int64).view(np.uint64) * self.multipliers).sum(axis=2)


@dataclass(frozen=True)
class NormBandedLSH:
    """Separate tables for each band of similar norms, so that a few long vectors do not crowd all others together.

    A query's ``k`` best inner products are at least as large as those among the ``landmarks``, which are some of the
    stored vectors. It skips every band whose largest norm cannot reach that.
    """

    bands: dict[int, PStableLSH]
    landmarks: np.ndarray
    k: int

    def buckets(
        self, vectors: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each band, the vectors that are in it, and their bucket in each of its tables."""
        for band, members in arrays.iter_group_indices(bands):
            yield band, members, self.bands[band].buckets(vectors[members])[:, :, None]

    def probed_buckets(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each band, the queries that search it, and the buckets that they probe in each of its tables."""
        needed = np.zeros(len(queries))
        if len(self.landmarks) > self.k:
            # One landmark may be the query itself.
            assured = np.partition(queries @ self.landmarks.T, -self.k - 1, axis=1)[
                :, -self.k - 1
            ]
            needed = assured / np.linalg.norm(queries, axis=1) * (1 - 1e-9)
        for band, hashes in self.bands.items():
            if len(askers := np.flatnonzero(needed <= hashes.largest_norm)):
                yield band, askers, hashes.probed_buckets(queries[askers])


def _likely_perturbations(projections: int, count: int) -> np.ndarray:
    """Columns that mark sets of boundaries, numbered from the nearest, in the order of their expected cost.

    The nearest and the farthest boundary belong to one projection, and so on inwards; no set holds both.
    """
    boundaries = 2 * projections
    near = np.arange(1, projections + 1) / (2 * projections + 2)
    expected = np.square(np.concatenate([near, 1 - near[::-1]])).tolist()
    chosen = [()]
    waiting = [(expected[0], (0,))] if projections else []
    while waiting and len(chosen) < count:
        _, crossed = heapq.heappop(waiting)
        is_possible = boundaries - 1 - crossed[-1] not in crossed
        if is_possible:
            chosen.append(crossed)
        if crossed[-1] + 1 < boundaries:
            for kept in (crossed[:-1], crossed)[: 1 + is_possible]:
                following = (*kept, crossed[-1] + 1)
                heapq.heappush(
                    waiting,
                    (sum(expected[boundary] for boundary in following), following),
                )
    marks = np.zeros((boundaries, len(chosen)))
    for column, crossed in enumerate(chosen):
        marks[list(crossed), column] = 1
    return marks
