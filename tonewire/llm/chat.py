"""Format logged conversations as training text and deduplicate their cumulative snapshots.

A service that logs every request stores each conversation many times, one exchange longer each time. A rolling
hash identifies every prefix of every conversation, and an anti-join keeps the conversations that are not a proper
prefix of another. Deduplication uses only hashes; the text is shuffled once, for rendering.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tonewire.operators.joins import fits_broadcast, lookup
from tonewire.sources.storage import scratch, stage

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ("position", *_HASH_COLUMNS)
_MAX_TURN = (1 << 63) - 1
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text (ChatML by default), and the role to train on.

    ``stand_in`` replaces any delimiter inside a role or text to prevent injection of fake turns.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    stand_in: str = "\N{REPLACEMENT CHARACTER}"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = 1000,
) -> DataFrame:
    """Deduplicate and render conversations from ``(conv_id, turn, role, text)`` rows.

    A conversation is dropped if its roles and texts, ordered by ``turn``, are a prefix of a longer one. Among exact
    duplicates, the smallest ``conv_id`` is kept. Returns ``(conv_id, part, n_turns, n_copies, text, trained_spans)``,
    where the spans are half-open character ranges covering the trained role's texts and their closing delimiters.
    Conversations longer than ``part_turns`` turns are split into parts, so no row or task has to hold one in full.
    Later parts lack the earlier turns as context. With ``part_turns=None``, each conversation is always one row.

    Duplicate rows count once. Distinct turns with the same number are all kept, ordered by hash, and null turn
    numbers sort last. A null text becomes empty and a null role becomes ``unknown``. Rows with a null ``conv_id``
    are dropped. Other columns are ignored, and empty input returns no rows.
    """
    part_turns = _MAX_TURN if part_turns is None else part_turns
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    message = struct(
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", message.alias("said")
    )
    with scratch(turns.sparkSession) as materialize:
        turns_with_part = _assign_parts(turns, part_turns, materialize)
        maximal = _find_maximal_conversations(
            _prefix_hashes(turns_with_part, part_turns, materialize)
        )
        part = explode(sequence(lit(0), floor((col("position") - 1) / part_turns)))
        parts = stage(maximal.select("conv_id", part.alias("part"), "n_copies"))

    if fits_broadcast(parts):
        turns_with_part = turns_with_part.join(broadcast(parts), _PART_KEY, "left_semi")
    fingerprinted = transform(
        collect_set("said"),
        lambda turn: struct(_turn_fingerprint(turn), turn.alias("said")),
    )
    grouped = turns_with_part.groupBy(*_PART_KEY).agg(
        sort_array(fingerprinted)["said"].alias("turns")
    )
    return grouped.join(parts, _PART_KEY).select(
        *_PART_KEY,
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(
            transform("turns", lambda turn: concat(*_render_turn(turn, template))), ""
        ).alias("text"),
        _training_spans(col("turns"), template).alias("trained_spans"),
    )


def _turn_fingerprint(message: Column) -> Column:
    """Return a key that identifies and sorts a turn: its number and two hashes of its role and text."""
    hashes = (
        xxhash64(lit(name), message["role"], message["text"]).alias(name)
        for name in _HASH_COLUMNS
    )
    return struct(message["turn"].alias("turn"), *hashes).alias("mark")


def _assign_parts(
    turns: DataFrame, part_turns: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each turn's ``part``. Row numbers are computed only for conversations with more than ``part_turns`` rows."""
    long_conv_ids = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns).drop("count")
    )
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", lit(0).cast("bigint"))
    fingerprinted = turns.select("*", _turn_fingerprint(col("said")))
    join_key = struct("conv_id", "mark").alias("key")
    fingerprints = materialize(
        lookup(
            fingerprinted.drop("said"), long_conv_ids, "conv_id", "left_semi"
        ).distinct()
    )
    numbered = _with_running_sums(fingerprints, "mark", materialize, position=lit(1))
    part = floor((col("position") - 1) / part_turns)
    later_parts = stage(numbered.filter(part > 0).select(join_key, part.alias("part")))
    return (
        lookup(
            fingerprinted.select("conv_id", "said", join_key),
            later_parts,
            "key",
            "left",
        )
        .drop("key")
        .fillna({"part": 0})
    )


def _prefix_hashes(
    turns: DataFrame, part_turns: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each turn's ``position`` and two rolling hashes, the running sums of position-dependent turn hashes.

    Sums are computed within each part, then offset by the totals of the preceding full parts.
    """
    grouped = turns.groupBy(*_PART_KEY).agg(
        sort_array(collect_set(_turn_fingerprint(col("said")))).alias("marks")
    )
    position = col("part") * part_turns + col("pos") + 1
    part_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = {
        name: xxhash64(position, f"col.{name}").cast("decimal(19, 0)")
        for name in _HASH_COLUMNS
    }
    sums = (F.sum(term).over(part_window).alias(name) for name, term in terms.items())
    local_sums = materialize(
        grouped.select(*_PART_KEY, posexplode("marks")).select(
            *_PART_KEY, position.alias("position"), *sums
        )
    )

    part_ends = local_sums.filter(col("position") % part_turns == 0)
    totals = _with_running_sums(
        part_ends, "part", materialize, **{name: col(name) for name in _HASH_COLUMNS}
    )
    offsets = materialize(
        totals.select("conv_id", col("part") + 1, struct(*_HASH_COLUMNS)).toDF(
            *_PART_KEY, "carried"
        )
    )
    global_sums = {
        name: col(name) + coalesce(f"carried.{name}", lit(0)) for name in _HASH_COLUMNS
    }
    return (
        local_sums.join(offsets, _PART_KEY, "left")
        .withColumns(global_sums)
        .select("conv_id", *_PREFIX_KEY)
    )


def _with_running_sums(
    rows: DataFrame,
    order_by: str,
    materialize: Callable[[DataFrame], DataFrame],
    **terms: Column,
) -> DataFrame:
    """Add running sums of ``terms`` per conversation. Long ones span partitions, which exchange only their totals."""
    partitioned = materialize(
        rows.repartitionByRange("conv_id", order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    local_window = (
        Window.partitionBy("conv_id", "slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("conv_id", "slice").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    offset = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in terms
        )
    )
    sums = {
        name: F.sum(term).over(local_window) + col(f"carried.{name}")
        for name, term in terms.items()
    }
    offsets = totals.select("conv_id", "slice", offset.alias("carried"))
    return (
        partitioned.join(offsets, ["conv_id", "slice"])
        .withColumns(sums)
        .drop("carried")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the last prefix and ``n_copies`` of each conversation to keep. Both sides of the anti-join are deduplicated."""
    full_hashes = prefixes.groupBy("conv_id").agg(
        *(max_by(name, "position").alias(name) for name in _PREFIX_KEY)
    )
    deduplicated = full_hashes.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefix_counts = prefixes.groupBy(struct(*_PREFIX_KEY).alias("prefix")).agg(
        count("*").alias("conversations")
    )
    is_proper_prefix = (struct(*_PREFIX_KEY) == col("prefix")) & (
        col("conversations") > col("n_copies")
    )
    return deduplicated.join(
        prefix_counts.filter("conversations > 1"), is_proper_prefix, "left_anti"
    )


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Render a turn's header and body, replacing any delimiters embedded in its role or text."""
    role, text, replacement = turn["role"], turn["text"], lit(template.stand_in)
    for delimiter in (template.before_role, template.after_role, template.after_text):
        role, text = (
            replace(column, lit(delimiter.strip()), replacement)
            for column in (role, text)
        )
    role = replace(role, lit(template.after_role), replacement)
    header = concat(lit(template.before_role), role, lit(template.after_role))
    return header, concat(text, lit(template.after_text))


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["length"] + length(header)
        end = start + length(body)
        extended_spans = concat(
            acc["spans"], array(struct(start, end)).cast(_SPANS_TYPE)
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).cast("bigint").alias("length"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
