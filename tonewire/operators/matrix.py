"""A distributed sparse document-term matrix, and iterative models with one parameter vector per word.

Both are stored as DataFrames, so vocabulary size is unbounded. Texts and words are hash-partitioned into blocks.
In each sweep (one pass over the texts), every word block sends its vectors to the text blocks containing those
words and receives partial sums back. A word that occurs in every text is sent once per text block, so text blocks
are few and large. Each task streams its block in small chunks. Only a small summary of each sweep is collected to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    pmod,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from tonewire.functions.arrays import literal_array
from tonewire.functions.kernels import (
    SparseRows,
    encoded,
    flat,
    in_chunks,
    pack,
    split_by,
    to_lists,
    unpack,
)
from tonewire.settings import session_settings
from tonewire.sources.storage import settle

# The state of a word block is a matrix with one row per word.
SendFn = Callable[[np.ndarray], np.ndarray]
RespondFn = Callable[[SparseRows, np.ndarray], tuple[np.ndarray, float]]
UpdateFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Approximate limits on cells and distinct words per text block. Extra blocks are added only to use all cores.
_BLOCK_CELLS = 16_000_000
_LEAST_BLOCK_CELLS = 20_000
_READER_WORDS = 400_000
_CHUNK_CELLS = 200_000

# Use one word block per _BLOCK_WORDS words, and at least one per _WORD_BLOCK_CELLS cells.
_BLOCK_WORDS, _WORD_BLOCK_CELLS = 4096, 500_000

# Rows here are large, so Spark's default batch size would send a Python worker its whole partition at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

# A word block, the text blocks that read it, and the indices of each reader's words within the word block (places)
# and within the text block (slots).
_ROUTING_SCHEMA = "block bigint, readers array<bigint>, places array<array<int>>, slots array<array<int>>"
_MODEL_SCHEMA = f"{_ROUTING_SCHEMA}, size bigint, state binary"
_MESSAGE_SCHEMA = "_block bigint, sender bigint, slots array<int>, numbers binary"
_REPLY_SCHEMA = "block bigint, sender bigint, numbers binary, loss double"

# A chunk's serialized rows, its distinct words, and their indices in the text block's vocabulary.
_CHUNK_SCHEMA = (
    "_block bigint, chunk bigint, texts binary, words array<string>, slots array<int>"
)


class WordMatrix(AbstractContextManager):
    """A sparse document-term matrix, partitioned for repeated sweeps.

    ``rows`` is a stored table with arrays of distinct ``words``, their ``weights``, and any other columns. ``key``
    names a unique column. The partitioned data is cached until the ``with`` block exits, and can be recomputed.
    """

    def __init__(self, rows: DataFrame, key: str):
        spark, self.source = rows.sparkSession, rows
        exploded_words = rows.select(posexplode("words"))
        self.height, num_cells, vocab_size = exploded_words.agg(
            count_if(col("pos") == 0), count("*"), approx_count_distinct("col")
        ).first()
        parallelism = max(
            min(spark.sparkContext.defaultParallelism, num_cells // _LEAST_BLOCK_CELLS),
            1,
        )
        num_text_blocks = parallelism * max(
            math.ceil(num_cells / _BLOCK_CELLS / parallelism), 1
        )
        num_word_blocks = max(
            math.ceil(vocab_size / _BLOCK_WORDS),
            math.ceil(num_cells / _WORD_BLOCK_CELLS),
            parallelism,
        )
        while min(vocab_size, num_cells / num_text_blocks) > _READER_WORDS:
            first_block = rows.filter(xxhash64(key) % num_text_blocks == 0).select(
                explode("words")
            )
            (vocab_size,) = first_block.agg(approx_count_distinct("col")).first()
            num_text_blocks *= max(math.ceil(vocab_size / _READER_WORDS), 1)

        def encode_chunks(
            block_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            block_vocab = pa.array([], pa.string())
            for chunk_id, texts in enumerate(in_chunks(batches, "words", _CHUNK_CELLS)):
                word_lists = encoded(texts["words"])
                chunk_vocab, columns = (
                    word_lists.values.dictionary,
                    pa.ListArray.from_arrays(
                        word_lists.offsets, word_lists.values.indices
                    ),
                )
                encoded_vocab = pc.dictionary_encode(
                    pa.concat_arrays([block_vocab, chunk_vocab])
                )
                slots = encoded_vocab.indices[len(block_vocab) :]
                block_vocab = encoded_vocab.dictionary
                packed_texts = pack(
                    texts.drop_columns(["_block", "words"]).append_column(
                        "_columns", columns
                    )
                )
                fields = {"words": chunk_vocab, "slots": slots}
                list_columns = {
                    name: pa.ListArray.from_arrays([0, len(chunk_vocab)], items)
                    for name, items in fields.items()
                }
                yield pa.record_batch(
                    {
                        "_block": [block_key[0]],
                        "chunk": [chunk_id],
                        "texts": packed_texts,
                        **list_columns,
                    }
                )

        def build_routing_table(block_key: tuple, word_refs: pa.Table) -> pa.Table:
            (word_refs,) = (
                word_refs.sort_by([("reader", "ascending"), ("slot", "ascending")])
                .combine_chunks()
                .to_batches()
            )
            block_vocab = pc.unique(word_refs["word"]).sort()
            reader_ids = word_refs["reader"].to_numpy()
            readers, word_indices = split_by(
                reader_ids, pc.index_in(word_refs["word"], block_vocab)
            )
            _, slots = split_by(reader_ids, word_refs["slot"])
            fields = {
                "readers": pa.array(readers),
                "places": word_indices,
                "slots": slots,
                "words": block_vocab,
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in fields.items()
            }
            return pa.table({"block": [block_key[0]], **list_columns})

        partition_keys = literal_array(
            _choose_block_partition_keys(spark, num_text_blocks), "bigint"
        )
        keyed_df = rows.filter(size("words") > 0).withColumn(
            "_block", partition_keys[pmod(xxhash64(key), num_text_blocks)]
        )
        chunks = _materialize_in_small_batches(
            keyed_df.repartition(num_text_blocks, "_block")
            .groupBy("_block")
            .applyInArrow(encode_chunks, _CHUNK_SCHEMA)
        )
        self._blocks = num_text_blocks
        self._chunks = chunks.repartition(num_text_blocks, "_block").persist()
        word_slots_df = self._chunks.select(
            "_block", inline(arrays_zip("words", "slots"))
        ).distinct()
        word_refs_df = word_slots_df.toDF("reader", "word", "slot").withColumn(
            "block", pmod(xxhash64("word"), num_word_blocks)
        )
        self._links = _materialize_in_small_batches(
            word_refs_df.groupBy("block").applyInArrow(
                build_routing_table, f"{_ROUTING_SCHEMA}, words array<string>"
            )
        )
        self.width = self._links.agg(F.sum(size("words"))).first()[0] or 0

    def __exit__(self, *_exc_info: object) -> None:
        self._chunks.unpersist()

    def random_model(self, numbers: int) -> DataFrame:
        """Initialize a model with ``numbers`` standard normal values per word, seeded for reproducibility."""

        def initialize_state(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                state = np.random.default_rng(block["block"][0].as_py()).normal(
                    size=block["size"][0].as_py() * numbers
                )
                yield block.append_column("state", pa.array([state.tobytes()]))

        word_blocks = self._links.withColumn("size", size("words").cast("bigint")).drop(
            "words"
        )
        # Initializing lazily in the first sweep would start a second Python worker per core, which then stays alive.
        return _materialize_in_small_batches(
            word_blocks.mapInArrow(initialize_state, _MODEL_SCHEMA)
        )

    def sweep(
        self, model: DataFrame, send: SendFn, respond: RespondFn, update: UpdateFn
    ) -> tuple[DataFrame, float, np.ndarray]:
        """Run one pass over the texts and return the updated model, total loss and flattened sum of summaries.

        ``send(state)`` returns the vectors of a word block. ``respond(texts, vectors)`` returns a row of partial
        sums per word in a text chunk, and the chunk's loss. ``update(state, sums)`` returns the next state and a
        summary.
        """
        model_columns = model.columns

        def compute_partial_sums(
            block_id: int, slots_by_sender: dict, vectors: np.ndarray, chunks: Iterator
        ) -> Iterator[pa.RecordBatch]:
            sums, loss = None, 0.0
            for chunk in chunks:
                slots = chunk["slots"].values.to_numpy()
                chunk_sums, chunk_loss = respond(
                    SparseRows(unpack(chunk["texts"])), vectors[slots]
                )
                if sums is None:
                    sums = np.zeros((len(vectors), chunk_sums.shape[1]))
                sums[slots] += chunk_sums
                loss += chunk_loss
            for sender, slots in slots_by_sender.items():
                reply = {
                    "numbers": [sums[slots].tobytes()],
                    "loss": [loss / len(slots_by_sender)],
                }
                yield pa.record_batch(
                    {"block": [sender], "sender": [block_id], **reply}
                )

        def update_block(group: pa.Table) -> pa.Table:
            block = group.filter(group["state"].is_valid()).select(model_columns)
            replies = group.filter(group["state"].is_null())
            num_words = block["size"][0].as_py()
            word_indices = flat(pc.list_flatten(block["places"]))
            partial_sums = np.frombuffer(
                b"".join(replies.sort_by("sender")["numbers"].to_pylist())
            ).reshape(len(word_indices), -1)
            sums = np.stack(
                [
                    np.bincount(word_indices, column, num_words)
                    for column in partial_sums.T
                ],
                axis=1,
            )
            state, summary = update(
                np.frombuffer(block["state"][0].as_buffer()).reshape(num_words, -1),
                sums,
            )
            totals = np.append(replies["loss"].to_numpy().sum(), summary)
            block = block.drop_columns("state").append_column(
                "state", pa.array([state.tobytes()])
            )
            return block.append_column("totals", to_lists(totals[None]))

        replies = self._answers(
            self._chunks.drop("words"), model, send, compute_partial_sums, _REPLY_SCHEMA
        )
        # A join here would square the optimizer's size estimate in every sweep, until computing it takes hours.
        combined_df = model.unionByName(replies, allowMissingColumns=True)
        updated_model = _materialize_in_small_batches(
            combined_df.groupBy("block").applyInArrow(
                update_block, f"{_MODEL_SCHEMA}, totals array<double>"
            )
        )
        totals = (
            updated_model.select(posexplode("totals"))
            .groupBy("pos")
            .sum("col")
            .toArrow()
            .sort_by("pos")
        )
        loss, *summary = totals.column(1).to_numpy()
        return updated_model.drop("totals"), loss, np.array(summary)

    def describe_rows(
        self,
        model: DataFrame,
        send: SendFn,
        vectorize: Callable[[SparseRows, np.ndarray], np.ndarray],
        *keep_columns: str,
    ) -> DataFrame:
        """Return the rows with a ``vector`` column, computed per chunk by ``vectorize(texts, vectors)``.

        If ``keep_columns`` is given, the other source columns are left out of the materialized result.
        """
        output_columns = list(keep_columns) or self.source.columns

        def vectorize_chunks(
            _block_id: int,
            _slots_by_sender: dict,
            vectors: np.ndarray,
            chunks: Iterator,
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                texts = unpack(chunk["texts"])
                text_vectors = to_lists(
                    vectorize(
                        SparseRows(texts), vectors[chunk["slots"].values.to_numpy()]
                    )
                )
                columns = texts["_columns"].combine_chunks()
                words = pa.ListArray.from_arrays(
                    columns.offsets, chunk["words"].values.take(columns.values)
                )
                output = texts.append_column("words", words).select(output_columns)
                yield from output.append_column("vector", text_vectors).to_batches()

        schema = _extend_schema(
            self.source.select(*output_columns).schema, "vector array<double>"
        )
        return _materialize_in_small_batches(
            self._answers(self._chunks, model, send, vectorize_chunks, schema)
        )

    def word_vectors(self, model: DataFrame, send: SendFn) -> DataFrame:
        """Return one ``(word, vector)`` row per word in the vocabulary."""

        def extract_vectors(block: pa.Table) -> pa.Table:
            words = block["words"][0].values
            vectors = send(
                np.frombuffer(block["state"][0].as_buffer()).reshape(len(words), -1)
            )
            return pa.table({"word": words, "vector": to_lists(vectors)})

        model_with_words = model.select("block", "state").join(
            self._links.select("block", "words"), "block"
        )
        return model_with_words.groupBy("block").applyInArrow(
            extract_vectors, "word string, vector array<double>"
        )

    def _answers(
        self,
        chunks: DataFrame,
        model: DataFrame,
        send: SendFn,
        answer: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Send word vectors to each text block and apply ``answer(block_id, slots_by_sender, vectors, chunks)``.

        ``vectors`` has one row per slot in the text block, and ``slots_by_sender`` maps each word block to the
        slots it filled.
        """

        def send_messages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                vectors = send(
                    np.frombuffer(block["state"].as_buffer()).reshape(
                        block["size"].as_py(), -1
                    )
                )
                payloads = [
                    vectors[word_indices.values.to_numpy()].tobytes()
                    for word_indices in block["places"].values
                ]
                route = {
                    "_block": block["readers"].values,
                    "sender": pa.repeat(block["block"], len(payloads)),
                }
                yield pa.record_batch(
                    {**route, "slots": block["slots"].values, "numbers": payloads}
                )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_rows = (
                row for batch in batches for row in batch.to_struct_array()
            )
            for block_id, rows in groupby(
                partition_rows, lambda row: row["_block"].as_py()
            ):
                slots_by_sender, payloads = {}, []
                while (row := next(rows))["sender"].is_valid:
                    slots = slots_by_sender[row["sender"].as_py()] = (
                        row["slots"].values.to_numpy().copy()
                    )
                    payloads.append(
                        np.frombuffer(row["numbers"].as_py()).reshape(len(slots), -1)
                    )
                vectors = np.empty((sum(map(len, payloads)), payloads[0].shape[1]))
                for slots in reversed(slots_by_sender.values()):
                    vectors[slots] = payloads.pop()
                yield from answer(
                    block_id, slots_by_sender, vectors, chain([row], rows)
                )

        # The inputs are co-partitioned, so the chunks are not shuffled. Messages have a null chunk ID and sort first.
        messages = model.mapInArrow(send_messages, _MESSAGE_SCHEMA).repartition(
            self._blocks, "_block"
        )
        combined_df = chunks.unionByName(
            messages, allowMissingColumns=True
        ).repartition(self._blocks, "_block")
        return combined_df.sortWithinPartitions("_block", "chunk").mapInArrow(
            process_partition, schema
        )


def compute_truncated_svd(
    matrix: WordMatrix, k: int, tolerance: float = 0.02, max_sweeps: int = 100
) -> tuple[np.ndarray, DataFrame, SendFn]:
    """Return the top ``k`` singular values, a model, and a function that extracts its right singular vectors.

    Uses LOBPCG (Knyazev, 2001). Each word's state holds its row of a small basis and of that basis's image under
    the matrix's Gram operator; the next basis is computed from their inner products alone. Stops when every
    residual is within ``tolerance`` relative to its squared singular value, and raises ``RuntimeError`` if it has
    not converged after ``max_sweeps``. Components beyond the rank of the matrix are zero-padded.
    """
    num_vectors = k + 8
    model = matrix.random_model(num_vectors)
    retained_coeffs = np.zeros((num_vectors, 0))
    search_coeffs = np.eye(num_vectors)
    if matrix.width == 0:
        return np.zeros(k), model, lambda state: state[:, :k]
    for _ in range(max_sweeps):
        model, gram = _extend_basis(matrix, model, retained_coeffs, search_coeffs)
        basis, image = np.split(np.eye(len(gram)), 2, axis=1)
        orthonormal = _orthonormal_coefficients(basis.T @ gram @ basis)
        eigenvalues, eigenvectors = np.linalg.eigh(
            orthonormal.T @ (basis.T @ gram @ image) @ orthonormal
        )
        eigenvalues = eigenvalues[::-1][:num_vectors]
        ritz_coeffs = (orthonormal @ eigenvectors[:, ::-1])[:, :num_vectors]
        residuals = image @ ritz_coeffs - basis @ ritz_coeffs * eigenvalues
        residual_norms = np.sqrt(np.abs((residuals * (gram @ residuals)).sum(axis=0)))
        noise_floor = 1e-6 * eigenvalues[0]
        if np.all(
            residual_norms[:k] <= np.maximum(tolerance * eigenvalues[:k], noise_floor)
        ):
            rank = np.count_nonzero(eigenvalues[:k] > 1e-10 * eigenvalues[0])
            projection = np.pad(basis @ ritz_coeffs[:, :rank], ((0, 0), (0, k - rank)))
            return (
                np.pad(np.sqrt(eigenvalues[:rank]), (0, k - rank)),
                model,
                lambda state: state @ projection,
            )
        # Keep the previous Ritz vectors in the basis, which makes the iteration conjugate.
        basis_coeffs = np.hstack(
            [
                ritz_coeffs,
                np.eye(len(ritz_coeffs))[
                    :, : min(num_vectors, retained_coeffs.shape[1] // 2)
                ],
            ]
        )
        retained_coeffs = np.hstack([basis @ basis_coeffs, image @ basis_coeffs])
        search_coeffs = (residuals / residual_norms.clip(noise_floor))[
            :, residual_norms > noise_floor
        ]
    raise RuntimeError(
        f"The singular values had not converged after {max_sweeps} sweeps."
    )


def _extend_basis(
    matrix: WordMatrix,
    model: DataFrame,
    retained_coeffs: np.ndarray,
    search_coeffs: np.ndarray,
) -> tuple[DataFrame, np.ndarray]:
    """Add search directions and their images to the retained basis, and return the model and its Gram matrix."""

    def update(state: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        retained_basis, retained_images = np.split(state @ retained_coeffs, 2, axis=1)
        extended_state = np.hstack(
            [retained_basis, state @ search_coeffs, retained_images, images]
        )
        return extended_state, extended_state.T @ extended_state

    def apply_gram_operator(
        texts: SparseRows, vectors: np.ndarray
    ) -> tuple[np.ndarray, float]:
        return texts.transposed_times(texts.times(vectors)), 0.0

    model, _, inner_products = matrix.sweep(
        model, lambda state: state @ search_coeffs, apply_gram_operator, update
    )
    return model, inner_products.reshape(math.isqrt(len(inner_products)), -1)


def _orthonormal_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that combine vectors with this Gram matrix into an orthonormal basis of their span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-9 * eigenvalues[-1]
    return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])


def _materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, _SMALL_BATCH_CONF):
        return settle(rows)


def _choose_block_partition_keys(spark: SparkSession, blocks: int) -> list[int]:
    """Choose one key per block so that each hashes to a different one of ``blocks`` partitions."""
    partition_keys = (
        spark.range(64 * blocks).groupBy(pmod(F.hash("id"), blocks)).agg(F.min("id"))
    )
    return sorted(key for _, key in partition_keys.collect())


def _extend_schema(schema: StructType, columns: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns)])
