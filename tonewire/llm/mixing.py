"""Mix sources to target weights, producing a shuffled, sharded stream of fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Each shard samples a block count per source, a
pseudorandom permutation maps the source's next draws to block indices, and blocks are joined to their slots on those
indices. Permutations are computed on demand and no table is collected to the driver, so this scales in the number of
documents, blocks, shards and sources. Blocks are planned as document spans, so tokens are only shuffled on request.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tonewire.llm import arrays
from tonewire.llm.tasks import compute_text_metrics
from tonewire.llm.words import TokenizedTexts
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import running_totals
from tonewire.sources.storage import scratch, stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each task samples this many shards from an equal share of every source's quota.
_SHARDS_PER_RUN = 32
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``blocks`` has one ``(shard, slot, source, epoch, block, spans)`` row per block.

    A span is a token range in a document, given by ``doc_id``, ``start`` and ``length``. ``placed`` has one row per
    document, and ``contents`` holds the documents' tokens.
    """

    blocks: DataFrame
    placed: DataFrame
    contents: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)`` per document; ``taken`` includes repeats."""
        tokens_taken = (
            self.blocks.select(inline("spans"))
            .groupBy("position")
            .agg(F.sum("length").alias("taken"))
        )
        non_empty_docs = self.placed.filter("size > 0").join(
            tokens_taken, "position", "left"
        )
        all_docs = non_empty_docs.unionByName(
            self.placed.filter("size = 0"), allowMissingColumns=True
        ).fillna(0, ["taken"])
        return all_docs.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def tokens(self) -> DataFrame:
        """Return each block's tokens and source documents as ``(shard, slot, source, tokens, doc_ids, lengths)``.

        Each document is tokenized once, regardless of how many blocks it appears in.
        """
        spans = self.blocks.select("shard", "slot", "source", inline("spans"))
        span_list = collect_list(
            struct("shard", "slot", "source", "start", "length")
        ).alias("cuts")
        doc_spans = (
            spans.groupBy("position")
            .agg(span_list)
            .join(self.placed.filter("size > 0"), "position")
        )
        with_tokens = lookup(
            doc_spans.select("position", "doc_id", "identity", "cuts"),
            self.contents,
            "identity",
            small=False,
        )
        exploded_spans = with_tokens.select(
            "position", "doc_id", "tokens", inline("cuts")
        )
        span_tokens = F.slice(
            "tokens", (col("start") + 1).cast("int"), col("length").cast("int")
        ).alias("tokens")
        sorted_spans = sort_array(
            collect_list(struct("position", "doc_id", "length", span_tokens))
        ).alias("pieces")
        return (
            exploded_spans.groupBy("shard", "slot", "source")
            .agg(sorted_spans)
            .withColumns(
                {"tokens": flatten("pieces.tokens"), "doc_ids": col("pieces.doc_id")}
            )
            .withColumn("lengths", col("pieces.length"))
            .drop("pieces")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    content: str = "text",
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mix:
    """Mix ``(doc_id, source, <content>)`` rows using weights given as ``(source, weight)`` rows or a mapping.

    The ``content`` column holds either token arrays or text, which is tokenized on ASCII whitespace. A total of
    ``budget`` times the corpus token count is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source size; the excess is redistributed to the other sources, and is dropped only if all are capped.
    Each source contributes exactly its target, rounded to the nearest token, and uses every block once before
    repeating any. Blocks hold ``block_tokens`` tokens, except for each source's last block and last draw. Shards hold
    about ``shard_blocks`` blocks.

    The result depends only on the rows and ``seed``, not on row order or partitioning. Null is treated as a separate
    source. Sources without a positive weight contribute nothing, and weights for the same source are summed. Null
    content has no tokens, and long content spans multiple blocks. Duplicate rows and rows with null ids are treated
    as ordinary documents, extra columns are ignored, and empty input produces an empty mix.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or budget < 0:
        raise ValueError(
            "Epochs, block length and shard length must be positive, and the budget not negative."
        )
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    docs = docs.select(
        "doc_id", col("source").cast("string"), col(content).alias("content")
    )
    size, tokens = _size_and_tokens(docs)
    doc_key = struct(
        xxhash64(lit(seed), "doc_id", "content").alias("hash"), "doc_id"
    ).alias("identity")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source")).alias("named")

    with scratch(spark) as materialize:
        doc_sizes = materialize(
            docs.select("doc_id", "source", source_key, doc_key, size.alias("size"))
        )
        end_offsets = running_totals(
            doc_sizes.withColumn("end", col("size")), ["source", "identity"], ["end"]
        )
        doc_positions = materialize(
            end_offsets.withColumn("position", col("end") - col("size")).drop("end")
        )
        source_ranges = doc_positions.groupBy("named").agg(
            F.min("position").alias("origin"), F.sum("size").alias("source_size")
        )
        valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
        source_weights = valid_weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = _with_targets(
            materialize(
                source_ranges.join(source_weights, "named", "left").fillna(0.0)
            ),
            budget,
            max_epochs,
        )
        doc_layout = stage(
            lookup(doc_positions, sources.drop("weight"), "named").drop("named")
        )

        slots = _slots(sources, block_tokens, shard_blocks, seed)
        assigned_blocks = slots.join(
            _pack_blocks(doc_layout, block_tokens), ["origin", "block"]
        )
        blocks = stage(
            assigned_blocks.select(
                "shard",
                "slot",
                "source",
                "epoch",
                "block",
                _truncate_spans(col("length")),
            )
        )
    contents = (
        docs.select(doc_key, "content")
        .dropDuplicates(["identity"])
        .select("identity", tokens.alias("tokens"))
    )
    return Mix(blocks, doc_layout, contents)


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for results that fall out of range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << half_bits[pending]) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = arrays.mix64(key + arrays.GOLDEN_GAMMA)
            left, right = right, left ^ arrays.mix64(key + right) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)


def draw_counts(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample slot counts per source from a multinomial over the remaining quotas, resampling any slots over quota."""
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _size_and_tokens(docs: DataFrame) -> tuple[Column, Column]:
    if isinstance(docs.schema["content"].dataType, ArrayType):
        return coalesce(array_size("content"), lit(0)).cast("bigint"), col("content")
    metrics = compute_text_metrics(
        lambda texts: {"size": TokenizedTexts.of(texts).counts},
        "size bigint",
        "content",
    )
    return metrics["size"], regexp_extract_all(
        col("content").cast("string"), lit(_WORD_PATTERN), 0
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _pack_blocks(doc_layout: DataFrame, block_tokens: int) -> DataFrame:
    """Pack documents into ``(origin, source, block, spans)``. Sources are keyed by ``origin``, their start offset."""
    offset = col("position") - col("origin")
    block_size = lit(block_tokens)
    first_block, last_block = (
        call_function("div", pos, block_size)
        for pos in (offset, offset + col("size") - 1)
    )
    doc_blocks = doc_layout.filter("size > 0 AND target > 0").withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    relative_offset = offset - col("block") * block_tokens
    start = greatest(-relative_offset, lit(0))
    end = least(block_size - relative_offset, "size")
    offset_in_block = greatest(relative_offset, lit(0)).alias("at")
    span = struct(
        offset_in_block,
        "position",
        "doc_id",
        start.alias("start"),
        (end - start).alias("length"),
    )
    return doc_blocks.groupBy("origin", "block").agg(
        first("source").alias("source"), sort_array(collect_list(span)).alias("spans")
    )


def _truncate_spans(length: Column) -> Column:
    """Truncate a block's ``spans`` to its first ``length`` tokens."""
    spans_in_range = F.filter("spans", lambda span: span["at"] < length)
    return transform(
        spans_in_range,
        lambda span: span.withField(
            "length", least(span["length"], length - span["at"])
        ).dropFields("at"),
    ).alias("spans")


def _slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block and a token count to each slot, returning ``(shard, slot, origin, epoch, block, length)``."""
    targets = sources.select(
        "origin",
        "source_size",
        F.round("target").cast("bigint").alias("wanted"),
        xxhash64("named", lit(seed)),
    ).toDF("origin", "size", "wanted", "key")
    epoch_blocks, extra_blocks = (
        f"({tokens} + {block_tokens - 1}) div {block_tokens}"
        for tokens in ("size", "wanted % size")
    )
    quotas = targets.filter("wanted > 0").withColumn(
        "quota", expr(f"wanted div size * ({epoch_blocks}) + {extra_blocks}")
    )
    num_shards = math.ceil((quotas.agg(F.sum("quota")).first()[0] or 1) / shard_blocks)
    num_runs = math.ceil(num_shards / _SHARDS_PER_RUN)
    shards_per_run = math.ceil(num_shards / num_runs)

    # Split each quota equally across evenly spaced runs. The first run varies by source to spread out small sources.
    quota_parts = quotas.withColumn("parts", least("quota", lit(num_runs))).selectExpr(
        "*", "explode(sequence(0, parts - 1))"
    )
    run_quotas = quota_parts.selectExpr(
        *targets.columns,
        f"(col * {num_runs} + pmod(key, {num_runs})) div parts AS run",
        "quota * col div parts AS first",
        "quota * (col + 1) div parts AS last",
    )

    def sample_shards(table: pa.Table) -> pa.Table:
        columns = {
            name: column.to_numpy()
            for name, column in zip(table.column_names, table.sort_by("origin").columns)
        }
        run = int(columns["run"][0])
        draw_offsets = columns["first"].copy()
        shard_tables = []
        shard_sizes = np.diff(
            np.arange(shards_per_run + 1)
            * (columns["last"] - draw_offsets).sum()
            // shards_per_run
        )
        for shard, size in enumerate(shard_sizes.tolist(), run * shards_per_run):
            rng = np.random.default_rng([seed % (1 << 64), shard])
            counts = draw_counts(rng, size, columns["last"] - draw_offsets)
            source_columns = (
                np.repeat(columns[name], counts)
                for name in ("origin", "size", "wanted", "key")
            )
            blocks = _map_draws_to_blocks(
                arrays.ranges(draw_offsets, counts), *source_columns, block_tokens
            )
            shard_tables.append(
                pa.table(
                    {
                        "shard": np.full(size, shard),
                        "slot": rng.permutation(size),
                        **blocks,
                    }
                )
            )
            draw_offsets += counts
        return pa.concat_tables(shard_tables)

    schema = "shard bigint, slot bigint, origin bigint, epoch bigint, block bigint, length bigint"
    return run_quotas.groupBy("run").applyInArrow(sample_shards, schema)


def _map_draws_to_blocks(
    draw_indices: np.ndarray,
    origins: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
    keys: np.ndarray,
    block_tokens: int,
) -> dict[str, np.ndarray]:
    """Map per-source draw indices to blocks. Each epoch uses its own permutation, with the partial block last."""
    epochs, block_indices = np.divmod(draw_indices, -(-sizes // block_tokens))
    lengths = np.minimum(
        np.minimum(sizes, targets - epochs * sizes) - block_indices * block_tokens,
        block_tokens,
    )
    num_full_blocks = sizes // block_tokens
    epoch_keys = arrays.mix64(arrays.mix64(keys) + epochs.astype(np.uint64))
    is_full = block_indices < num_full_blocks
    block_indices[is_full] = permute_indices(
        block_indices[is_full], num_full_blocks[is_full], epoch_keys[is_full]
    )
    return {
        "origin": origins,
        "epoch": epochs,
        "block": block_indices,
        "length": lengths,
    }
