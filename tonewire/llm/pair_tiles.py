"""Exact counts of adjacent id pairs, using direct addressing into tiles of the co-occurrence matrix.

Ids are frequency ranks, so most pairs fall in one corner of the matrix. Ranks are split into bands that widen as
frequency drops, and each pair of bands defines a tile. Sufficiently dense tiles are counted in a dense array, and
sparse tiles as sorted coordinates. Tasks pre-aggregate their pairs and emit one packed row per stripe of a tile: every
``stride``-th cell starting at ``phase``. Each tile's stripe count is sized from its measured pair count, so the reduce
tasks stay balanced regardless of how the ids are correlated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tonewire.llm import arrays
from tonewire.llm.blocks import block_bytes, fan_out
from tonewire.llm.tasks import iter_text_batches

# Each band is four times as wide as the previous one, within these bounds. Cell indices then fit in 64 bits, and an
# odd stride is coprime with every width, so it spreads a skewed column across all stripes.
_NARROWEST_BAND, _WIDEST_BAND = 1 << 8, 1 << 30

# Count cells in a dense array if it needs at most this many slots per entry.
_SLOTS_PER_ENTRY = 8

_STRIPE_KEY = ("tile", "stride", "phase")
_PACKED_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_STRIPE_KEY, "entries"], pa.int64()),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class Tiling:
    """The tile layout for ids 1 to ``ranks``. Id 0 is a separator and is never part of a pair."""

    ranks: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold any id."""
        return np.min_scalar_type(self.ranks)

    @property
    def widths(self) -> np.ndarray:
        widths = [_NARROWEST_BAND]
        while sum(widths) <= self.ranks:
            widths.append(min(4 * widths[-1], _WIDEST_BAND))
        return np.array(widths)

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile and cell index of each adjacent id pair."""
        widths = self.widths
        band_offsets = arrays.lengths_to_offsets(self.widths)
        starts = pair_starts(ids)
        bands = arrays.find_parent_indices(band_offsets, ids)
        index_in_band = ids.astype(np.int64) - band_offsets[bands]
        tiles = bands[:-1] * len(widths) + bands[1:]
        cells = index_in_band[:-1] * widths[bands[1:]] + index_in_band[1:]
        return tiles[starts].astype(np.min_scalar_type(len(widths) ** 2)), cells[starts]

    def cells_in(self, tile: int) -> int:
        return int(self.widths[list(divmod(tile, len(self.widths)))].prod())

    def ids_at(self, tile: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right ids for the given cells of a tile."""
        (row, column), band_offsets = divmod(
            tile, len(self.widths)
        ), arrays.lengths_to_offsets(self.widths)
        left, right = np.divmod(cells, self.widths[column])
        return left + band_offsets[row], right + band_offsets[column]

    def stored(self, ids: np.ndarray) -> dict[str, list]:
        """Build an ``(ids, tile_pairs)`` input row for ``frequent_pairs``. The ids must end with a separator."""
        tile_pairs = np.bincount(self.locate(ids)[0], minlength=1)
        return {"ids": [ids.astype(self.id_type).tobytes()], "tile_pairs": [tile_pairs]}


def pair_starts(ids: np.ndarray) -> np.ndarray:
    """Return the start index of each adjacent pair in which neither id is a separator."""
    return np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))


def count_cells(
    cells: np.ndarray, num_slots: int, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells, out of ``num_slots`` possible, and their summed ``counts`` (default 1 each)."""
    if num_slots <= _SLOTS_PER_ENTRY * len(cells):
        dense_counts = np.bincount(cells, counts)
        nonzero_cells = np.flatnonzero(dense_counts)
        return nonzero_cells, dense_counts[nonzero_cells].astype(np.int64)
    if counts is None:
        return np.unique(cells, return_counts=True)
    order = np.argsort(cells)
    offsets = arrays.run_offsets(cells[order])
    return cells[order[offsets[:-1]]], arrays.list_sums(counts[order], offsets)


def frequent_pairs(sequences: DataFrame, tiling: Tiling, min_count: int) -> DataFrame:
    """Return ``(left, right, count)`` for ids adjacent at least ``min_count`` times in ``Tiling.stored`` rows.

    If the stripe count exceeds a task's fan-out limit, an intermediate stage merges coarser stripes and splits them.
    """
    spark = sequences.sparkSession
    pairs_per_tile = (
        sequences.select(posexplode("tile_pairs").alias("tile", "pairs"))
        .groupBy("tile")
        .sum("pairs")
    )
    pairs_per_task = block_bytes(spark) // 4
    stripes_per_tile = {
        tile: pairs / pairs_per_task for tile, pairs in pairs_per_tile.collect()
    }
    num_combiners = math.ceil(sum(stripes_per_tile.values()) / fan_out(spark)) | 1
    strides = {
        tile: math.ceil(stripes / num_combiners) | 1
        for tile, stripes in stripes_per_tile.items()
    }

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in (
            chunk
            for batch in batches
            for chunk in iter_text_batches(batch["ids"], 4 * pairs_per_task)
        ):
            tiles, cells = tiling.locate(arrays.unpack(packed, tiling.id_type)[0])
            for tile, indices in arrays.iter_group_indices(tiles):
                tile_counts = _Stripe(
                    tile, 1, 0, *count_cells(cells[indices], tiling.cells_in(tile))
                )
                yield tile_counts.cut(strides[tile])

    def merge_and_split(rows: pa.Table) -> pa.Table:
        return pa.table(_Stripe.total(rows, tiling).cut(num_combiners))

    def merge_and_filter(rows: pa.Table) -> pa.Table:
        stripe = _Stripe.total(rows, tiling)
        is_frequent = stripe.counts >= min_count
        left, right = tiling.ids_at(
            stripe.tile, stripe.slots[is_frequent] * stripe.stride + stripe.phase
        )
        return pa.table(
            {"left": left, "right": right, "count": stripe.counts[is_frequent]}
        )

    partial_counts = sequences.select("ids").mapInArrow(
        count_partition_pairs, from_arrow_schema(_PACKED_SCHEMA)
    )
    if num_combiners > 1:
        salted = partial_counts.withColumn(
            "relay", pmod(xxhash64(spark_partition_id()), lit(num_combiners))
        )
        partial_counts = salted.groupBy(*_STRIPE_KEY, "relay").applyInArrow(
            merge_and_split, partial_counts.schema
        )
    return partial_counts.groupBy(*_STRIPE_KEY).applyInArrow(
        merge_and_filter, "left bigint, right bigint, count bigint"
    )


@dataclass(frozen=True)
class _Stripe:
    """The ``counts`` for cells ``slots * stride + phase`` of a tile, in ascending cell order."""

    tile: int
    stride: int
    phase: int
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def total(cls, rows: pa.Table, tiling: Tiling) -> _Stripe:
        """Sum the packed partial counts for one stripe."""
        tile, stride, phase = (rows[name][0].as_py() for name in _STRIPE_KEY)
        entries = rows["entries"].to_pylist()
        deltas, counts = (
            list(map(_unpack_int64, rows[name].to_pylist(), entries))
            for name in ("gaps", "counts")
        )
        slots = np.concatenate(list(map(np.cumsum, deltas)))
        num_slots = tiling.cells_in(tile) // stride + 1
        return cls(
            tile, stride, phase, *count_cells(slots, num_slots, np.concatenate(counts))
        )

    def cut(self, num_parts: int) -> pa.RecordBatch:
        """Split into ``num_parts`` finer stripes and return a packed row for each non-empty one."""
        slots, part_ids = np.divmod(self.slots, num_parts)
        rows = [
            {
                "tile": self.tile,
                "stride": self.stride * num_parts,
                "phase": self.phase + self.stride * part,
                "entries": len(indices),
                "gaps": _downcast_to_bytes(np.diff(slots[indices], prepend=0)),
                "counts": _downcast_to_bytes(self.counts[indices]),
            }
            for part, indices in arrays.iter_group_indices(
                part_ids.astype(np.min_scalar_type(num_parts))
            )
        ]
        return pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _downcast_to_bytes(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack_int64(packed: bytes, entries: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // entries}").astype(np.int64)
