"""Tokenize and hash batches of texts directly on their UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tonewire.llm import arrays

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_normalization_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = build_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans the word indices ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, table: bytes = WHITESPACE_TABLE
    ) -> TokenizedTexts:
        """Lowercase texts and split them on ASCII whitespace.

        To split on other separators, pass a ``table`` from ``build_normalization_table``.
        """
        raw, byte_offsets = arrays.unpack(texts)
        view = memoryview(raw)
        bounds = byte_offsets.tolist()
        padded = b" ".join(
            [
                b"",
                *(view[start:end] for start, end in zip(bounds, bounds[1:])),
                b" " * 8,
            ]
        )
        data = np.frombuffer(padded.translate(table), np.uint8)
        in_word = data != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = word_boundaries[0::2] + 1
        ends = word_boundaries[1::2] + 1
        text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def spellings(self) -> pa.Array:
        """Return the normalized bytes of each word."""
        return arrays.pack(
            self.data[self.data != _SPACE], arrays.lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        view = arrays.sliding_uint64_view(self.data)
        lengths = self.lengths
        hashes = arrays.mix64(
            view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        byte_offsets = 8 * arrays.ranges(1, tail_block_counts)
        tail_blocks = (
            view[self.starts[word_indices] + byte_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        block_hashes = arrays.mix64(
            arrays.mix64(tail_blocks) + byte_offsets.view(np.uint64)
        )
        hashes[long_words] += arrays.list_sums(
            block_hashes, arrays.lengths_to_offsets(tail_block_counts)
        )
        return hashes + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's shingles of ``size`` words.

    A shorter text produces one shingle, and an empty text produces none.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    rolling_hashes = hashes.copy()
    for step in range(1, min(size, len(hashes))):
        short_text_starts = offsets[:-1][(word_counts > 0) & (word_counts <= step)]
        short_text_hashes = rolling_hashes[short_text_starts]
        rolling_hashes[:-step] = arrays.mix64(rolling_hashes[:-step]) + hashes[step:]
        rolling_hashes[short_text_starts] = short_text_hashes
    return arrays.mix64(
        rolling_hashes[arrays.ranges(offsets[:-1], shingle_counts)]
    ), arrays.lengths_to_offsets(shingle_counts)


def distinct_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (hash, text index) pairs, sorted by hash."""
    order = arrays.argsort_hashes(hashes)
    hashes = hashes[order]
    text_indices = arrays.owners(offsets)[order]
    run_starts = arrays.run_offsets(hashes, text_indices)[:-1]
    return hashes[run_starts], text_indices[run_starts]
