"""Language-model scoring: train a hashed maximum-entropy model on a corpus, and score documents with it.

The vocabulary is a table of word ranks that grows with the corpus and stays distributed. The weights are a
fixed-size hash table. They are trained in a few steps, each on a separate subset of the documents: workers run
gradient descent from the current weights, and their updates are averaged. Training tokenizes each text once, and
both token counting and the training steps read the stored tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, pmod, xxhash64

from tonewire import settings
from tonewire.llm import arrays
from tonewire.llm.blocks import (
    KeyLookup,
    block_count,
    assign_block,
    split_into_blocks,
    text_bytes,
    append_columns,
    with_values,
)
from tonewire.llm.maxent import BRANCHING_FACTOR, MaxEnt, Tokens, WordTree
from tonewire.llm.tasks import broadcast_model
from tonewire.operators.ordering import number_rows
from tonewire.sources.storage import scratch, stage

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_ENCODED_SCHEMA = "part bigint, batch bigint, keys binary, counts binary, codes binary, offsets binary, step bigint"

# Approximate upper and lower bounds on the amount of text a worker trains on per step.
_WORKER_BYTES = 32 << 20
_MIN_WORKER_BYTES = 4 << 20

# Text batch size. It keeps the working arrays small enough for the allocator to reuse their memory;
# allocating new pages for larger arrays can cost as much as the computation itself.
_BATCH_BYTES = 2 << 20

# Shard count and fan-in for the tree aggregation of worker updates.
_NUM_SHARDS = 64
_FAN_IN = 64


@dataclass(frozen=True)
class LanguageModel:
    """A ``(token, rank)`` vocabulary with its token totals, and the maximum-entropy weights."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    maxent: MaxEnt

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        hash_rows: int = 1 << 18,
        steps: int = 3,
        learning_rate: float = 0.5,
    ) -> LanguageModel:
        """Train on every token of the ``(doc_id, text)`` rows, in a single epoch divided into ``steps``.

        Tokens are words, split on ASCII whitespace and with A-Z lowercased, plus one end token per text.
        They are identified by 64-bit hashes. Null text is treated as empty, and duplicate rows count each time. The
        result does not depend on the input partitioning. The weights take 64 bytes for each of ``hash_rows``.
        """
        spark = docs.sparkSession
        if hash_rows * BRANCHING_FACTOR * 4 > max(
            settings.get_max_broadcast_bytes(spark), 64 << 20
        ):
            raise ValueError(
                f"{hash_rows} rows of weights exceed {settings.BROADCAST_BYTES}."
            )
        docs = docs.select(
            xxhash64("doc_id", "text").alias("draw"), col("text").cast("string")
        )
        step_bytes = text_bytes(docs) / steps
        parallelism = min(
            spark.sparkContext.defaultParallelism, int(step_bytes / _MIN_WORKER_BYTES)
        )
        num_workers = max(math.ceil(step_bytes / _WORKER_BYTES), parallelism, 1)
        with scratch(spark) as keep:
            num_partitions = num_workers * max(
                math.ceil(step_bytes / num_workers / _BATCH_BYTES), 1
            )
            encoded = keep(
                _encode_batches(docs, steps, num_partitions), partition_by="step"
            )
            partial_counts = encoded.select("keys", "counts").mapInArrow(
                _count_tokens, "token bigint, count bigint"
            )
            counts = keep(
                partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
            )
            vocabulary = stage(
                number_rows(counts.orderBy(desc("count"), "token"), "rank").select(
                    "token", "rank"
                )
            )
            runs = sorted(
                counts.groupBy("count").agg(count("*")).collect(), reverse=True
            )
            run_counts, run_lengths = np.array(runs, np.int64).reshape(-1, 2).T
            num_tokens = int(run_counts @ run_lengths)
            vocab_size = int(run_lengths.sum())

            tree = WordTree(run_counts, arrays.lengths_to_offsets(run_lengths) + 1)
            maxent = MaxEnt(
                tree,
                np.zeros((hash_rows, BRANCHING_FACTOR), np.float32),
                np.zeros(hash_rows, np.uint32),
            )
            for step in range(steps):
                step_batches = (
                    encoded.filter(col("step") == step)
                    .withColumn("block", col("part") % num_workers)
                    .drop("counts")
                )
                maxent = _train_step(
                    maxent,
                    step_batches,
                    vocabulary,
                    num_workers,
                    max(num_workers, vocab_size >> 20),
                    learning_rate,
                )
        return cls(vocabulary, num_tokens, vocab_size, maxent)

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Add or replace ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every ``(doc_id, text)`` row.

        ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under a
        unigram model with additive ``smoothing``. Both treat all out-of-vocabulary words as one outcome with the same
        low probability, so gibberish scores low and the difference between the scores reflects context. Null text is
        treated as empty, leaving only the end token. A model trained on no rows has only the out-of-vocabulary
        outcome, and scores every text 0.
        """
        maxent = broadcast_model(docs.sparkSession, self.maxent)
        smoothed_total = self.train_tokens + smoothing * (self.distinct_tokens + 1)
        oov_prob = smoothing / smoothed_total
        known_log_prob = math.log10(1 - oov_prob or 1)
        oov_log_prob = math.log10(oov_prob)

        def get_texts(table: pa.Table) -> pa.ChunkedArray:
            return pc.struct_field(table["row"], "text")

        def score_batch(tokens: Tokens, ranks: np.ndarray) -> list[np.ndarray]:
            counts = maxent.value.tree.counts_of(ranks)
            log_probs = np.where(
                counts > 0,
                maxent.value.log10_probabilities(tokens, ranks) + known_log_prob,
                oov_log_prob,
            )
            per_token = (
                counts > 0,
                np.log10((counts + smoothing) / smoothed_total),
                log_probs,
            )
            return [
                np.diff(tokens.offsets),
                *(arrays.list_sums(values, tokens.offsets) for values in per_token),
            ]

        def score_block(table: pa.Table, rank_lookup: KeyLookup) -> pa.Table:
            columns = zip(
                *starmap(score_batch, _ranked_batches(get_texts(table), rank_lookup))
            )
            return append_columns(schema, table["row"], *map(np.concatenate, columns))

        blocks = block_count(docs)
        rows, schema = split_into_blocks(docs, blocks, _SCORES_SCHEMA)
        num_ranges = max(blocks, self.distinct_tokens >> 20)
        scored = with_values(
            rows,
            num_ranges,
            lambda table: _distinct_batch_keys(get_texts(table)),
            self.vocabulary,
            score_block,
            schema,
        )
        return scored.select("row.*", *schema.names[1:])


def _slices_by_bytes(values: pa.Array | pa.ChunkedArray, size: int) -> Iterator[slice]:
    return arrays.batch_slices(
        arrays.lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy()),
        size,
    )


def _token_batches(
    texts: pa.Array | pa.ChunkedArray, size: int = _BATCH_BYTES
) -> Iterator[Tokens]:
    return (Tokens.of(texts[batch]) for batch in _slices_by_bytes(texts, size))


def _distinct_batch_keys(texts: pa.ChunkedArray) -> np.ndarray:
    """Return the distinct keys of each batch, concatenated."""
    sorted_keys = (np.sort(tokens.keys) for tokens in _token_batches(texts))
    return np.concatenate([keys[arrays.run_offsets(keys)[:-1]] for keys in sorted_keys])


def _ranked_batches(
    texts: pa.ChunkedArray, rank_lookup: KeyLookup
) -> Iterator[tuple[Tokens, np.ndarray]]:
    """Return the tokens of each batch with their vocabulary ranks."""
    batches = list(_token_batches(texts))
    keys, inverse_indices = zip(*(arrays.distinct(tokens.keys) for tokens in batches))
    ranks = np.split(
        rank_lookup(np.concatenate(keys)),
        np.cumsum([len(batch_keys) for batch_keys in keys]),
    )
    return zip(batches, map(np.take, ranks, inverse_indices))


def _encode_batches(docs: DataFrame, steps: int, num_partitions: int) -> DataFrame:
    """Hash-partition the texts into ``num_partitions`` per step, then tokenize and dictionary-encode them in batches.

    Each batch stores its distinct ``keys`` with their ``counts``, its tokens as ``codes`` that index those keys, and
    its text ``offsets``. A partition is a single batch unless long or duplicate texts make it too large.
    """

    def encode_partition(table: pa.Table) -> pa.Table:
        (partition_key,), batches = table.select(["part", "step"])[:1].to_pylist(), []
        for batch_index, tokens in enumerate(
            _token_batches(table.sort_by("draw")["text"], 2 * _BATCH_BYTES)
        ):
            keys, codes = arrays.distinct(tokens.keys)
            columns = (
                keys,
                np.bincount(codes).astype(np.uint32),
                codes.astype(np.uint32),
                tokens.offsets,
            )
            packed = zip(
                ("keys", "counts", "codes", "offsets"), map(np.ndarray.tobytes, columns)
            )
            batches.append({**partition_key, "batch": batch_index, **dict(packed)})
        return pa.Table.from_pylist(batches)

    partitioned = docs.withColumns(
        {"step": pmod("draw", lit(steps)), "part": assign_block(num_partitions, "draw")}
    )
    return partitioned.groupBy("step", "part").applyInArrow(
        encode_partition, _ENCODED_SCHEMA
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts across encoded batches, so that Spark gets one row per distinct token in each chunk."""
    for encoded in (
        batch[rows]
        for batch in batches
        for rows in _slices_by_bytes(batch["keys"], 4 * _BATCH_BYTES)
    ):
        unique_keys, inverse_indices = arrays.distinct(
            arrays.unpack(encoded["keys"], np.uint64)[0]
        )
        counts = np.bincount(
            inverse_indices, arrays.unpack(encoded["counts"], np.uint32)[0]
        )
        yield pa.record_batch(
            {"token": unique_keys.view(np.int64), "count": counts.astype(np.int64)}
        )


def _decode_batches(
    encoded: pa.Table, rank_lookup: KeyLookup
) -> Iterator[tuple[Tokens, np.ndarray]]:
    """Yield the tokens and ranks of each encoded batch, in an order that does not depend on partitioning."""
    keys, key_offsets = arrays.unpack(encoded["keys"], np.uint64)
    ranks = rank_lookup(keys)
    for row in np.lexsort([encoded["batch"], encoded["part"]]).tolist():
        indices = key_offsets[row] + np.frombuffer(
            encoded["codes"][row].as_buffer(), np.uint32
        )
        yield Tokens(
            keys.take(indices), np.frombuffer(encoded["offsets"][row].as_py(), np.int64)
        ), ranks.take(indices)


def _train_step(
    maxent: MaxEnt,
    encoded: DataFrame,
    vocabulary: DataFrame,
    num_workers: int,
    num_ranges: int,
    learning_rate: float,
) -> MaxEnt:
    """Update each weight row by the mean of the workers' deltas, weighted by how often each worker used the row."""
    model_broadcast = broadcast_model(encoded.sparkSession, maxent)

    def get_keys(table: pa.Table) -> np.ndarray:
        return arrays.unpack(table["keys"], np.uint64)[0]

    def train_block(table: pa.Table, rank_lookup: KeyLookup) -> pa.Table:
        base_model = model_broadcast.value
        local_model = model_broadcast.value.copy()
        worker = table["block"][0]
        for tokens, ranks in _decode_batches(table, rank_lookup):
            local_model.learn(tokens, ranks, learning_rate)
        updates = np.empty((len(local_model.weights), BRANCHING_FACTOR + 1), np.float32)
        weighted_deltas, usage_counts = np.split(updates, [BRANCHING_FACTOR], axis=1)
        usage_counts[:, 0] = local_model.uses - base_model.uses
        np.multiply(
            np.subtract(
                local_model.weights, base_model.weights, out=local_model.weights
            ),
            usage_counts.copy(),
            out=weighted_deltas,
        )
        packed = arrays.pack(
            updates, np.linspace(0, len(updates), _NUM_SHARDS + 1, dtype=np.int64)
        )
        return pa.table(
            {
                "worker": pa.repeat(worker, _NUM_SHARDS),
                "shard": np.arange(_NUM_SHARDS),
                "changes": packed,
            }
        )

    def sum_updates(table: pa.Table) -> pa.Table:
        updates, _ = arrays.unpack(table.sort_by("worker")["changes"], np.float32)
        total = updates.reshape(len(table), -1).sum(axis=0).tobytes()
        return pa.table(
            {
                "worker": table["team"][:1],
                "shard": table["shard"][:1],
                "changes": [total],
            }
        )

    schema = "worker bigint, shard bigint, changes binary"
    updates = with_values(
        encoded, num_ranges, get_keys, vocabulary, train_block, schema
    )
    num_groups = num_workers
    while num_groups > 1:
        grouped = updates.withColumn("team", floor(col("worker") / _FAN_IN)).groupBy(
            "team", "shard"
        )
        updates, num_groups = grouped.applyInArrow(sum_updates, schema), math.ceil(
            num_groups / _FAN_IN
        )
    with scratch(encoded.sparkSession) as keep:
        totals, _ = arrays.unpack(
            keep(updates).toArrow().sort_by("shard")["changes"], np.float32
        )
    model_broadcast.destroy()
    if len(totals) == 0:
        return maxent
    weighted_deltas, usage_counts = np.split(
        totals.reshape(-1, BRANCHING_FACTOR + 1), [BRANCHING_FACTOR], axis=1
    )
    weights = maxent.weights + weighted_deltas / np.maximum(usage_counts, 1)
    return replace(
        maxent,
        weights=weights,
        uses=maxent.uses + np.rint(usage_counts[:, 0] / num_workers).astype(np.uint32),
    )
