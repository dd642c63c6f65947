"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

A window is a suffix truncated to the minimum duplicate length. Equal windows are adjacent in the suffix array, but
the array for a whole corpus is far too large to shuffle, so it is built in independent buckets:

1. Windows are bucketed by their anchor (minimizer), the smallest hash of the n-grams they contain. Equal windows have
   equal anchors. Consecutive windows that share an anchor, typically about fourteen, form a run.
2. Anchors are counted. A run whose anchor occurs once has no duplicate and is not shuffled.
3. All other runs are shuffled by anchor, and deep-shallow sorting finds the equal windows in each task.
4. Hot anchors are salted across several tasks. The first occurrences in each task are then repartitioned by
   content for a second sort.

Hashes are only used for partitioning. Equality is always checked on the bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonewire.llm import arrays
from tonewire.llm.blocks import (
    KeyLookup,
    block_count,
    split_into_blocks,
    append_columns,
    with_totals,
)
from tonewire.llm.deep_shallow import sort_suffixes

_OUTPUT_FIELDS_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary"

# A span of consecutive windows in one document. Spans are shuffled as one packed row per sender and target task.
_SPAN_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("block", "<i4"),
        ("start", "<u4"),
        ("windows", "<i4"),
        ("state", "u1"),
    ]
)
_MESSAGE_SCHEMA = "task bigint, stretches binary, content binary"

# Span states: confirmed duplicate, awaiting its final sort, or awaiting the first of two sorts.
_REPEAT, _SORT_ONCE, _SORT_TWICE = range(3)

# Anchors with at most this many runs are partitioned by the blocks that contain them. A duplicated passage then
# reaches one task as a single span, instead of as overlapping runs that total five times its size.
_SMALL_BUCKET_RUNS = 16

_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    hot_pieces: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs under a smaller ``doc_id``.

    Matches are found in the original text, may overlap and never cross documents. Adds or replaces ``n_bytes``,
    ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept`` (the remaining bytes).
    With ``whole_characters``, partially matched characters are removed entirely, so ``kept`` is valid UTF-8.
    Anchors with more than ``hot_pieces`` runs are salted across several tasks, which does not affect the result.

    Every row is returned. Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows
    with the same id are not deduplicated against each other, so duplicates within a document are preserved. Null ids
    sort last, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long.")
    n_blocks = block_count(docs)
    blocks_df, schema = split_into_blocks(docs, n_blocks, _OUTPUT_FIELDS_SCHEMA)
    search = _DuplicateSearch(min_bytes, n_blocks, hot_pieces)

    messages = with_totals(
        blocks_df, n_blocks, search.weigh_anchors, search.send_shared, _MESSAGE_SCHEMA
    )
    for _ in (_SORT_TWICE, _SORT_ONCE):
        messages = messages.groupBy("task").applyInArrow(
            lambda table: search.sort(table), _MESSAGE_SCHEMA
        )

    def deduplicate_block(table: pa.Table, duplicates: pa.Table) -> pa.Table:
        block, (spans, _) = _TextBlock(table), arrays.unpack(
            duplicates["stretches"], _SPAN_DTYPE
        )
        return append_columns(
            schema, block.rows, *_cut(block, spans, min_bytes, whole_characters)
        )

    deduped_df = (
        blocks_df.groupBy("block")
        .cogroup(messages.groupBy("task"))
        .applyInArrow(deduplicate_block, schema)
    )
    return deduped_df.select("row.*", *schema.names[1:])


class _TextBlock:
    """The concatenated texts of a block, sorted so that every pass sees the same order."""

    def __init__(self, table: pa.Table) -> None:
        rows = arrays.whole(table["row"])
        self.rows = rows.take(
            pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")])
        )
        self.number = table["block"][0].as_py()
        self.docs = (
            self.rows.field("doc_id")
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        self.data, self.offsets = _to_padded_bytes(self.rows.field("text"))


class _WindowRuns(NamedTuple):
    """Runs of windows, as parallel arrays of start offset, window count, anchor and text index."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _WindowRuns:
        return _WindowRuns(*(column[selection] for column in self))

    def cut_to(self, max_windows: int) -> _WindowRuns:
        """Split the runs so that each has at most ``max_windows`` windows."""
        n_chunks = -(-self.windows // max_windows)
        parents = self.take(np.repeat(np.arange(len(n_chunks)), n_chunks))
        shifts = max_windows * arrays.ranges(0, n_chunks)
        return parents._replace(
            starts=parents.starts + shifts,
            windows=np.minimum(parents.windows - shifts, max_windows),
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    length: int
    tasks: int
    hot_pieces: int

    def weigh_anchors(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Emit each run's anchor with the values ``(1, block number)``, to be summed per anchor."""
        block = _TextBlock(table)
        anchors = self._pieces(block.data, block.offsets).anchors
        return anchors, np.broadcast_to([1, block.number], (len(anchors), 2))

    def send_shared(self, table: pa.Table, totals: KeyLookup) -> pa.Table:
        """Build messages for runs with shared anchors, first deduplicating frequent runs within the block."""
        block = _TextBlock(table)
        runs = self._pieces(block.data, block.offsets)
        counts, block_sums = totals(runs.anchors).reshape(-1, 2).T
        runs = runs.take(counts > 1)
        block_sums = block_sums[counts > 1]
        counts = counts[counts > 1]

        n_salts = np.ceil(np.minimum(counts / self.hot_pieces, np.sqrt(counts))).astype(
            np.int64
        )
        frequent = np.flatnonzero(counts > min(_SMALL_BUCKET_RUNS, self.hot_pieces))
        shuffle_keys = (block_sums << 8 | counts).astype(np.uint64)
        shuffle_keys[frequent] = runs.anchors[frequent] + (
            block.number % n_salts[frequent]
        ).astype(np.uint64)
        states = np.where(n_salts > 1, _SORT_TWICE, _SORT_ONCE)
        states[
            frequent[self._is_later_copy(block.data, runs.take(frequent), block.docs)]
        ] = _REPEAT
        shuffle_keys[states == _REPEAT] = 0

        gaps = runs.starts - arrays.lengths_to_offsets(runs.windows)[:-1]
        span_offsets = arrays.run_offsets(shuffle_keys, states, gaps)
        first_runs = span_offsets[:-1]
        spans = np.zeros(len(first_runs), _SPAN_DTYPE)
        spans["doc"], spans["block"] = block.docs[runs.texts[first_runs]], block.number
        spans["start"], spans["state"] = runs.starts[first_runs], states[first_runs]
        spans["windows"] = arrays.list_sums(runs.windows, span_offsets)
        return self._parcels(
            spans, shuffle_keys[first_runs], block.data, runs.starts[first_runs]
        )

    def sort(self, messages: pa.Table) -> pa.Table:
        """Emit the duplicates among the received windows, and forward those that need a second sort."""
        spans, _ = arrays.unpack(messages["stretches"], _SPAN_DTYPE)
        data, _ = _to_padded_bytes(messages["content"])
        offsets = arrays.lengths_to_offsets(self._content_bytes(spans))
        is_duplicate = self._repeated_windows(
            data, self._pieces(data, offsets), spans["doc"]
        )

        def slice_spans(
            starts: np.ndarray, windows: np.ndarray | int, state: int
        ) -> np.ndarray:
            parents = arrays.find_parent_indices(offsets, starts)
            sliced = spans[parents]
            sliced["start"], sliced["windows"], sliced["state"] = (
                sliced["start"] + starts - offsets[parents],
                windows,
                state,
            )
            return sliced

        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        needs_second_sort = spans["state"] == _SORT_TWICE
        pending = arrays.ranges(
            offsets[:-1][needs_second_sort], spans["windows"][needs_second_sort]
        )
        pending = pending[~is_duplicate[pending]]
        shuffle_keys = np.zeros(len(pending), np.uint64)
        for shift in (*range(0, self.length - 8, 8), self.length - 8):
            shuffle_keys = arrays.mix64(
                shuffle_keys + arrays.sliding_uint64_view(data)[pending + shift]
            )

        duplicates = [
            spans[spans["state"] == _REPEAT],
            slice_spans(edges[0::2], edges[1::2] - edges[0::2], _REPEAT),
        ]
        outgoing = np.concatenate([slice_spans(pending, 1, _SORT_ONCE), *duplicates])
        pad_width = (0, len(outgoing) - len(pending))
        return self._parcels(
            outgoing, np.pad(shuffle_keys, pad_width), data, np.pad(pending, pad_width)
        )

    def _repeated_windows(
        self, data: np.ndarray, runs: _WindowRuns, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Mark the start of every window that also occurs in an earlier document.

        The suffixes at run starts are sorted first to eliminate fully duplicated runs. The suffixes inside the
        remaining runs are then sorted, but only for anchors that still occur in more than one document.
        """
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate_run = self._is_later_copy(data, runs, doc_ids)
        is_duplicate[
            arrays.ranges(runs.starts[is_duplicate_run], runs.windows[is_duplicate_run])
        ] = True

        runs = runs.take(~is_duplicate_run)
        candidates, buckets = _find_cross_document_buckets(runs, doc_ids)
        runs = runs.take(candidates)
        for batch in arrays.batch_slices(
            arrays.lengths_to_offsets(runs.windows)[buckets], _SORT_BATCH_SIZE
        ):
            windows = runs.take(
                slice(buckets[batch.start], buckets[batch.stop])
            ).cut_to(1)
            is_duplicate[
                windows.starts[self._is_later_copy(data, windows, doc_ids)]
            ] = True
        return is_duplicate

    def _is_later_copy(
        self, data: np.ndarray, runs: _WindowRuns, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the runs that are byte-identical to a run in an earlier document."""
        candidates, buckets = _find_cross_document_buckets(runs, doc_ids)
        lengths = runs.windows[candidates] + self.length - 1
        order, bounds = sort_suffixes(data, runs.starts[candidates], lengths, buckets)
        suffix_array = candidates[order]
        run_docs = doc_ids[runs.texts[suffix_array]]
        is_duplicate = np.zeros(len(runs.starts), bool)
        is_duplicate[suffix_array] = run_docs > np.repeat(
            np.minimum.reduceat(run_docs, bounds[:-1]), np.diff(bounds)
        )
        return is_duplicate

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> _WindowRuns:
        """Group all windows of the texts into runs that share an anchor."""
        ngram_size = 8 * max(self.length // 16, 1)
        run_offsets, anchors = _find_minimizer_runs(
            data[: offsets[-1]], self.length, ngram_size
        )
        text_idx = np.flatnonzero(np.diff(offsets) >= self.length)
        begin = offsets[text_idx]
        end = offsets[text_idx + 1] - self.length + 1
        first_runs = arrays.find_parent_indices(run_offsets, begin)
        counts = np.searchsorted(run_offsets, end) - first_runs
        run_idx = arrays.ranges(first_runs, counts)
        starts = np.maximum(run_offsets[run_idx], np.repeat(begin, counts))
        ends = np.minimum(run_offsets[run_idx + 1], np.repeat(end, counts))
        runs = _WindowRuns(
            starts,
            ends - starts,
            arrays.mix64(anchors[run_idx]),
            np.repeat(text_idx, counts),
        )
        return runs.cut_to(self.length - ngram_size + 1)

    def _content_bytes(self, spans: np.ndarray) -> np.ndarray:
        return np.where(
            spans["state"] == _REPEAT, 0, spans["windows"] + self.length - 1
        )

    def _parcels(
        self,
        spans: np.ndarray,
        shuffle_keys: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
    ) -> pa.Table:
        """Build messages that route duplicates to their source block, and other spans and their bytes by shuffle key."""
        sort_tasks = arrays.hash_range(arrays.mix64(shuffle_keys), self.tasks)
        tasks = np.where(spans["state"] == _REPEAT, spans["block"], sort_tasks)
        order = arrays.argsort_hashes(tasks.astype(np.uint64) << 32)
        spans, tasks = spans[order], tasks[order]
        bounds = arrays.run_offsets(tasks)
        sizes = self._content_bytes(spans)
        content = arrays.pack(
            data[arrays.ranges(starts[order], sizes)],
            arrays.lengths_to_offsets(sizes)[bounds],
        )
        return pa.table(
            {
                "task": tasks[bounds[:-1]],
                "stretches": arrays.pack(spans, bounds),
                "content": content,
            }
        )


def _find_minimizer_runs(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of the runs of windows that share their smallest ``ngram_size``-byte hash."""
    n_windows = max(len(data) - window_size + 1, 0)
    ngrams_per_window = window_size - ngram_size + 1
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _HASH_BATCH_SIZE):
        hashes = (
            arrays.sliding_uint64_view(
                data[start : start + _HASH_BATCH_SIZE + window_size - 1]
            )
            * arrays.GOLDEN_GAMMA
        )
        hashes ^= hashes >> 32
        minimizers = hashes * arrays.GOLDEN_GAMMA
        for shift in range(8, ngram_size, 8):
            minimizers = (minimizers[:-8] + hashes[shift:]) * arrays.GOLDEN_GAMMA
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        first_idx = arrays.run_offsets(minimizers)[:-1]
        run_starts.append(start + first_idx)
        anchors.append(minimizers[first_idx])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    first_idx = arrays.run_offsets(anchors)[:-1]
    return np.append(run_starts[first_idx], n_windows), anchors[first_idx]


def _find_cross_document_buckets(
    runs: _WindowRuns, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of runs whose anchor occurs in multiple documents, grouped by anchor, and bucket offsets."""
    order = arrays.argsort_hashes(runs.anchors)
    buckets = arrays.run_offsets(runs.anchors[order])
    run_docs = doc_ids[runs.texts[order]]
    is_shared = np.minimum.reduceat(run_docs, buckets[:-1]) < np.maximum.reduceat(
        run_docs, buckets[:-1]
    )
    return order[np.repeat(is_shared, np.diff(buckets))], arrays.lengths_to_offsets(
        np.diff(buckets)[is_shared]
    )


def _cut(
    block: _TextBlock, duplicates: np.ndarray, window_size: int, whole_characters: bool
) -> tuple:
    """Remove the duplicate windows from a block's texts and return the output columns."""
    starts = duplicates["start"].astype(np.int64)
    ends = starts + duplicates["windows"] + window_size - 1
    text_idx = arrays.find_parent_indices(block.offsets, starts)
    for _ in range(3 if whole_characters else 0):
        starts -= _is_utf8_continuation(block.data[starts]) & (
            starts > block.offsets[text_idx]
        )
        ends += _is_utf8_continuation(block.data[ends]) & (
            ends < block.offsets[text_idx + 1]
        )

    # Put the text index in the high bits so that spans from adjacent texts are never merged.
    starts, ends = arrays.merge_spans(text_idx << 32 | starts, text_idx << 32 | ends)
    sizes, (text_idx, starts) = ends - starts, np.divmod(starts, 1 << 32)
    bounds = np.searchsorted(text_idx, np.arange(len(block.offsets)))
    n_removed = arrays.list_sums(sizes, bounds)
    rel_starts = starts - block.offsets[text_idx]
    kept = arrays.pack(
        np.delete(block.data, arrays.ranges(starts, sizes)),
        block.offsets - arrays.lengths_to_offsets(n_removed),
    )
    return (
        np.diff(block.offsets),
        n_removed,
        arrays.struct_lists(bounds, start=rel_starts, end=rel_starts + sizes),
        kept,
    )


def _is_utf8_continuation(values: np.ndarray) -> np.ndarray:
    return values & 0xC0 == 0x80


def _to_padded_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.unpack(column)
    return np.pad(data, (0, 8)), offsets
