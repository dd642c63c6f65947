"""Byte-level BPE on columns: encode text, decode token ids, and apply edits to already encoded text.

Token ids match tiktoken's output for ordinary text. No operation requires a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws, lit, struct
from pyspark.sql.types import StructType

from tonewire.llm import arrays
from tonewire.llm.blocks import append_columns
from tonewire.llm.prefix_encoder import ID_BITS, PrefixEncoder
from tonewire.llm.split_pattern import compile_split_pattern
from tonewire.llm.tasks import broadcast_model, iter_text_batches

# The split pattern always ends a piece where whitespace follows non-whitespace, regardless of context.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=\s)"

# A space followed by non-whitespace also always starts a piece. These are the UTF-8 lead bytes of whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

_PIECES_TYPE = pa.list_(pa.string())
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"
_CHECKSUMS_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
_MAX_VOCABULARY = 1 << ID_BITS
_ENCODED_AT_ONCE = 1 << 21
_DECODED_AT_ONCE = 1 << 19


class Tokenizer:
    """A BPE tokenizer whose vocabulary, a mapping of token to rank, is broadcast to the executors.

    Null texts and null id arrays are treated as empty. Special tokens are not recognised and are encoded as
    ordinary text. Invalid UTF-8 bytes are read as U+FFFD. Runtime is linear in the text length.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < _MAX_VOCABULARY for rank in ranks.values()
        ):
            raise ValueError(f"Ranks must be distinct and below {_MAX_VOCABULARY}.")
        self.vocabulary = broadcast_model(spark, _Vocabulary(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a ``.tiktoken`` file, with a Base64 token and its rank on each line. Only the driver needs the file."""
        with open(path, "rb") as file:
            entries = (line.split() for line in file if line.strip())
            return cls(
                spark, {base64.b64decode(token): int(rank) for token, rank in entries}
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        vocabulary = self.vocabulary

        @arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _unpack_id_lists(
                [
                    vocabulary.value.encode(batch)
                    for batch in iter_text_batches(texts, _ENCODED_AT_ONCE)
                ]
            )

        return encode_texts(concat_ws("", text).cast("binary"))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null and out-of-vocabulary ids decode to U+FFFD."""
        vocabulary = self.vocabulary

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [vocabulary.value.decode(batch) for batch in _id_batches(id_lists)]
            )

        return decode_ids(ids)

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        end: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Replace the characters in ``[start, end)`` of an encoded text and return the new token ids.

        Only the words around the edit are re-encoded, and the result is identical to encoding the new text in full.
        A null or too large position means the end of the text, and a null replacement is treated as empty.
        """
        vocabulary = self.vocabulary

        @arrow_udf("array<int>")
        def apply_edits(
            id_lists: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
        ) -> pa.Array:
            edits = zip(
                id_lists.fill_null([]),
                starts.to_pylist(),
                ends.to_pylist(),
                replacements.to_pylist(),
            )
            parts = zip(
                *(
                    vocabulary.value.cut_around(old_ids.values, *edit_args)
                    for old_ids, *edit_args in edits
                )
            )
            prefixes, edited_texts, suffixes = (
                pa.array(part, pa.binary()) for part in parts
            )
            return _unpack_id_lists(
                [
                    pc.binary_join_element_wise(
                        prefixes, vocabulary.value.encode(edited_texts), suffixes, b""
                    )
                ]
            )

        return apply_edits(ids, start, end, replacement)

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Append text to an encoded text. The token ids are identical to those of the concatenated text."""
        end_of_text = lit(None).cast("bigint")
        return self.edit(ids, end_of_text, end_of_text, text)

    def checksums(self, ids: Column | str) -> Column:
        """Return an audit struct: the token count and the SHA-256 of the ids (as 32-bit integers) and decoded bytes."""
        vocabulary = self.vocabulary

        def compute_digests(values: pa.Array) -> list[str]:
            return [hashlib.sha256(value).hexdigest() for value in values.to_pylist()]

        def checksum_batch(id_lists: pa.Array) -> pa.Array:
            counts = id_lists.value_lengths().to_numpy().astype(np.int64)
            packed = arrays.pack(
                id_lists.flatten().fill_null(-1).to_numpy().astype("<u4"),
                arrays.lengths_to_offsets(counts),
            )
            decoded_digests = compute_digests(vocabulary.value.decode(id_lists))
            columns = {
                "n_tokens": counts,
                "ids_sha256": compute_digests(packed),
                "decoded_sha256": decoded_digests,
            }
            return pa.record_batch(columns).to_struct_array()

        @arrow_udf(_CHECKSUMS_SCHEMA)
        def compute_checksums(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [checksum_batch(batch) for batch in _id_batches(id_lists)]
            )

        return compute_checksums(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the ``text`` of every row, including duplicates, and add or replace ``token_ids`` and ``n_tokens``.

    Unlike ``Tokenizer.encode``, this yields the ids in small batches, which uses much less memory.
    """
    added_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    vocabulary = tokenizer.vocabulary
    rows = docs.drop(*added_schema.names).select(struct("*").alias("row"))
    schema = StructType([*rows.schema, *added_schema]).toNullable()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_rows = batch["row"]
            for texts in iter_text_batches(
                remaining_rows.field("text").cast(pa.binary()), _ENCODED_AT_ONCE
            ):
                ids = _unpack_id_lists([vocabulary.value.encode(texts)])
                yield from append_columns(
                    schema, remaining_rows[: len(ids)], ids, ids.value_lengths()
                ).to_batches()
                remaining_rows = remaining_rows[len(ids) :]

    return rows.mapInArrow(encode_batches, schema).select("row.*", *added_schema.names)


class _Vocabulary:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pattern = compile_split_pattern()

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a final entry for unknown ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [
                id_to_token.get(rank, "�".encode())
                for rank in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text. Each distinct word, with its leading space, is split and encoded once."""
        data, text_offsets = arrays.unpack(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.pack(data, word_offsets).dictionary_encode()
        split = self.pattern.findall
        pieces = pa.array(
            [
                split(word.decode(errors="replace"))
                for word in words.dictionary.to_pylist()
            ],
            _PIECES_TYPE,
        )
        ids, offsets = self.encoder.encode(pieces.flatten())
        encoded_words = arrays.pack(ids, offsets[pieces.offsets])
        ids, offsets = arrays.unpack(encoded_words.take(words.indices))
        return arrays.pack(ids, offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        data, offsets = self._spell(id_lists.flatten())
        return arrays.pack(
            data,
            offsets[arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())],
        )

    def cut_around(
        self, ids: pa.Array, start: int | None, end: int | None, replacement: str | None
    ) -> tuple[bytes, ...]:
        """Split around an edit, returning the packed prefix ids, the edited text to re-encode and the packed suffix ids."""
        data, offsets = self._spell(ids)
        text = data.tobytes().decode(errors="replace")
        start, end = (
            len(text) if pos is None else min(max(pos, 0), len(text))
            for pos in (start, end)
        )
        end = max(start, end)
        left_match = regex.search(
            _SAFE_SPLIT_PATTERN, text, regex.REVERSE, endpos=start
        )
        right_match = regex.search(_SAFE_SPLIT_PATTERN, text, pos=end + 1)
        left = left_match.start() if left_match else 0
        right = right_match.start() if right_match else len(text)
        lo, hi = np.searchsorted(
            offsets, [len(text[:pos].encode()) for pos in (left, right)]
        )
        old_ids = ids.fill_null(-1).to_numpy().astype("<i4")
        return (
            old_ids[:lo].tobytes(),
            f"{text[left:start]}{replacement or ''}{text[end:right]}".encode(),
            old_ids[hi:].tobytes(),
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unknown_id = len(self.tokens) - 1
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().astype(np.uint64), unknown_id
        )
        return arrays.unpack(self.tokens.take(clamped_ids))


def _unpack_id_lists(packed: list[pa.Array]) -> pa.Array:
    ids, offsets = arrays.unpack(pa.chunked_array(packed), np.int32)
    return pa.ListArray.from_arrays(offsets, ids)


def _id_batches(id_lists: pa.Array) -> list[pa.Array]:
    id_lists = id_lists.fill_null([]) if id_lists.null_count else id_lists
    offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
    return [id_lists[batch] for batch in arrays.batch_slices(offsets, _DECODED_AT_ONCE)]
