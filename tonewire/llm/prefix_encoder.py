"""Executor-side byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes.
Every prefix of a piece therefore has one valid last token: the one that ends there and can follow the last token of
the preceding prefix. Each byte adds one entry to the DP table, and the encoding is recovered by backtracking.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa

from tonewire.llm import arrays

# Maximum bit width of a token id, so two ids can be packed into one key.
ID_BITS = 20

# DP tables for pieces up to this length are built in one vectorised pass, one byte position at a time.
_SHORT_PIECE_BYTES = 48

# Maximum cache size in a Python worker. A full cache is cleared, which does not affect results.
_REMEMBERED = 1 << 20


class PrefixEncoder:
    """Encodes pieces of text using the ``ranks`` of a vocabulary that includes every single byte.

    ``start`` is the sentinel last token of the empty prefix. The tokens ending at a byte are looked up from its tail:
    the longest substring ending at that byte that is a prefix of some token.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.start = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = [id_to_token.get(rank, b"") for rank in range(self.start + 1)]
        self._spellings = pa.array(self._tokens)
        tails = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._tail_ids = {tail: tail_id for tail_id, tail in enumerate(tails)}
        self._sizes = np.array([len(token) for token in self._tokens])
        self._longest_token = np.array(
            [_longest_known_suffix(tail, ranks) for tail in tails]
        )
        self._shorter_token = np.array(
            [_longest_known_suffix(token[1:], ranks) for token in self._tokens]
        )
        self._next_tail = _MemoizedFunction(partial(_next_tail, tails, self._tail_ids))
        self._may_follow = _MemoizedFunction(
            partial(_is_valid_token_pair, ranks, self._tokens)
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces as flattened token ids and offsets. An in-vocabulary piece encodes to one token."""
        data, offsets = arrays.unpack(pieces)
        last_tokens = self._tables(data, offsets)
        is_end = np.zeros(len(data), bool)
        vocab_ids = arrays.index_in(pieces.cast(pa.binary()), self._spellings)
        last_tokens[offsets[1:][vocab_ids >= 0] - 1] = vocab_ids[vocab_ids >= 0]
        starts, ends = offsets[:-1], offsets[1:] - 1
        while len(ends):
            is_end[ends] = True
            ends = ends - self._sizes[last_tokens[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        ends = np.flatnonzero(is_end)
        return last_tokens[ends].astype(np.int32), np.searchsorted(ends, offsets)

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the DP table in place so that entry ``n`` is the last token of ``piece[:n]``.

        Each entry depends only on the preceding bytes, so the table stays valid when bytes are appended to the piece.
        After any other edit, it is valid up to the edit position.
        """
        prefix_length = len(table) - 1
        tail = _longest_known_suffix(
            piece[:prefix_length][-self._sizes.max() :], self._tail_ids
        )
        for byte in piece[prefix_length:]:
            tail = self._next_tail[tail << 8 | byte]
            token = self._longest_token.item(tail)
            while not self._may_follow[
                table[-len(self._tokens[token])] << ID_BITS | token
            ]:
                token = self._shorter_token.item(token)
            table.append(token)
        return table

    def _tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token of the piece prefix ending at that byte."""
        last_tokens = np.empty(len(data), np.int64)
        lengths = np.diff(offsets)
        for piece_index in np.flatnonzero(lengths > _SHORT_PIECE_BYTES):
            piece_slice = slice(offsets[piece_index], offsets[piece_index + 1])
            last_tokens[piece_slice] = self.extend(
                [self.start], data[piece_slice].tobytes()
            )[1:]

        positions = offsets[:-1][lengths <= _SHORT_PIECE_BYTES]
        ends = offsets[1:][lengths <= _SHORT_PIECE_BYTES]
        tails, prefix_length = np.zeros_like(positions), 1
        while len(positions):
            tails = self._next_tail.of_all(tails << 8 | data[positions])
            pending = positions
            tokens = self._longest_token[tails]
            while len(pending):
                last_tokens[pending], sizes = tokens, self._sizes[tokens]
                prev_tokens = np.where(
                    sizes < prefix_length, last_tokens[pending - sizes], self.start
                )
                invalid = np.flatnonzero(
                    self._may_follow.of_all(prev_tokens << ID_BITS | tokens) == 0
                )
                pending = pending[invalid]
                tokens = self._shorter_token[tokens[invalid]]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            tails = tails[active]
            prefix_length = prefix_length + 1
        return last_tokens


def _next_tail(
    tails: list[bytes], tail_ids: Mapping[bytes, int], tail_and_byte: int
) -> int:
    tail, byte = divmod(tail_and_byte, 256)
    return _longest_known_suffix(tails[tail] + bytes([byte]), tail_ids)


def _is_valid_token_pair(
    ranks: Mapping[bytes, int], tokens: list[bytes], two_ids: int
) -> bool:
    """Return whether merging two tokens' bytes, lowest rank first, reproduces them. The first token may be empty."""
    pair = [
        tokens[token_id]
        for token_id in divmod(two_ids, 1 << ID_BITS)
        if tokens[token_id]
    ]
    parts = [bytes([byte]) for byte in b"".join(pair)]
    while True:
        merge_ranks = map(ranks.get, map(bytes.__add__, parts, parts[1:]))
        candidates = [
            (rank, index) for index, rank in enumerate(merge_ranks) if rank is not None
        ]
        if not candidates:
            return parts == pair
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _longest_known_suffix(data: bytes, suffix_ids: Mapping[bytes, int]) -> int:
    for start in range(len(data)):
        if data[start:] in suffix_ids:
            return suffix_ids[data[start:]]
    return 0


class _MemoizedFunction(dict):
    """A memoized integer function. Recent results are also kept in a direct-mapped array cache for ``of_all``."""

    def __init__(self, func: Callable[[int], int]) -> None:
        self._compute = func
        self._keys = np.full(_REMEMBERED, -1)
        self._answers = np.zeros(_REMEMBERED, np.int32)

    def __missing__(self, key: int) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        result = self[key] = self._compute(key)
        return result

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        slots = arrays.hash_range(
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA, len(self._keys)
        )
        results = self._answers[slots].astype(np.int64)
        misses = np.flatnonzero(self._keys[slots] != keys)
        results[misses] = list(map(self.__getitem__, keys[misses].tolist()))
        self._keys[slots[misses]], self._answers[slots[misses]] = (
            keys[misses],
            results[misses],
        )
        return results
