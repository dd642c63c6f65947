"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on its matches.

1. Deduplicate identical texts into one node each. Count shingles and prune nodes with too many unique ones to match.
2. Index the remaining nodes with ``pigeonhole``, which guarantees that every matching pair shares a posting list.
3. Compare each node with two leaders of its posting lists, which connects a group of near duplicates in linear time.
4. Split the groups into bundles of bounded size and reindex them, now avoiding only cross-group collisions. Compare
   bundles from different groups that share a posting list. Pairs within a group cannot change the result.

Steps 3 and 4 apply only to grouping. To list every matching pair, all candidates from step 2 are verified.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    sha2,
    shiftrightunsigned,
    sort_array,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from tonewire.llm import arrays
from tonewire.llm.blocks import (
    KeyLookup,
    block_bytes,
    block_count,
    assign_block,
    with_totals,
)
from tonewire.llm.pigeonhole import TokenSetMatrix, SignatureGenerator, JaccardThreshold
from tonewire.llm.tasks import iter_text_batches
from tonewire.llm.words import TokenizedTexts, distinct_per_text, hash_shingles
from tonewire.operators.graphs import connected_components
from tonewire.operators.joins import lookup
from tonewire.sources.storage import scratch, stage

_NODES_SCHEMA = "node bigint, digest binary, size bigint, slack bigint, tokens binary"
_POSTINGS_SCHEMA = """
    list bigint, part bigint, group bigint, bundle bigint, sets bigint, slack bigint, spare bigint,
    probes boolean, indexed boolean
"""

# Target number of tokens per bundle, and the minimum that each set counts toward that target.
_BUNDLE_TOKENS = 1 << 16
_LEAST_SET_TOKENS = 1 << 8

# The low bits of a node id are its index within its block. The low bits of a bundle id are its slot within
# a "crate": a bucket of up to _SEATS bundles from the same group.
_PLACE_BITS, _SEATS = 28, 64

# A bundle probed by more bundles than this is replicated across tasks.
_PROBES_PER_TASK = 256

_PARITY_BITS = 1024


class SimilarityJoin(NamedTuple):
    """The matching pairs of distinct texts, and the documents that contain each text."""

    links: DataFrame
    members: DataFrame


def similarity_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every ``(doc_id, text)`` row.

    Each document is represented by its set of ``shingle_words``-word shingles, split on ASCII whitespace and with
    A-Z lowercased; a shorter text is a single shingle. Documents match if the Jaccard similarity of their sets is at
    least ``similarity``, and ``component_id`` is the smallest id in a document's connected component. Shingles are
    compared by 64-bit hashes; nothing else is approximate, and texts are never truncated.

    A text that is null or has no words has an empty set and forms its own group. Rows with duplicate ids are each
    evaluated on their own text. A row with a null id matches normally, but its id is never chosen as a group's id.
    Other columns are ignored, and empty input returns no rows.
    """
    return _assign_similarity_groups(docs, shingle_words, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``similarity_groups``, with all its columns.

    Rows with the same id and text are deduplicated.
    """

    def row_key(digest: Column) -> Column:
        return concat_ws(":", "doc_id", F.hex(digest)).alias("key")

    canonical = _assign_similarity_groups(docs, shingle_words, similarity).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    rows = docs.select(
        row_key(_text_digest()), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(
        canonical.select(row_key(col("digest"))), "key", "left_semi"
    ).select("row.*")


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.75
) -> SimilarityJoin:
    """Return every matching pair underlying ``similarity_groups``, representing identical texts by their smallest id.

    ``links`` has ``(left_id, right_id, n_shared, n_union, similarity)`` for each matching pair of distinct texts,
    with the smaller id first. ``members`` has ``(doc_id, n_shingles, representative_id, n_links)`` for every row,
    where ``n_links`` counts the other rows it matches, including exact duplicates on either side. A text that is null
    or has no words represents itself and has no matches. A text with only null ids has a null representative.

    The cost grows with the number of matches, which is quadratic in the size of a group of distinct near duplicates.
    If only the groups are needed, ``similarity_groups`` finds them without enumerating the pairs.
    """
    threshold = _build_threshold(shingle_words, similarity)
    docs = docs.select("doc_id", col("text").cast("string"))
    blocks = block_count(docs)
    with scratch(docs.sparkSession) as keep:
        nodes = keep(_build_nodes(docs, blocks, shingle_words, threshold))
        sets = _init_singleton_groups(
            nodes.filter(col("tokens").isNotNull()).drop("digest")
        )
        candidates = keep(
            _pairs_across_groups(
                keep(_build_postings(sets, blocks, threshold)), sets, threshold, keep
            )
        )
        links = keep(
            _verify_candidate_pairs(
                candidates,
                sets,
                max(blocks, _estimate_block_count(candidates, sets)),
                threshold,
            )
        )

        members = keep(docs.select("doc_id", _text_digest()))
        text_counts = members.groupBy("digest").agg(
            F.min("doc_id").alias("head"), count("*").alias("copies")
        )
        texts = keep(
            nodes.filter(col("size") > 0)
            .select("node", "digest", "size")
            .join(text_counts, "digest")
        )
        for side in ("one", "other"):
            links = keep(
                lookup(
                    links,
                    texts.select("node", struct("head", "copies")).toDF(
                        side, f"{side}_text"
                    ),
                    side,
                )
            )
        ids = sort_array(array("one_text.head", "other_text.head"))
        jaccard = (col("n_shared") / col("n_union")).alias("similarity")
        doc_links = links.select(
            ids[0].alias("left_id"),
            ids[1].alias("right_id"),
            "n_shared",
            "n_union",
            jaccard,
        )
        return SimilarityJoin(
            stage(doc_links), stage(_with_link_counts(members, texts, links, keep))
        )


def _with_link_counts(
    members: DataFrame,
    texts: DataFrame,
    links: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    endpoints = stack(
        lit(2), "one", "other_text.copies", "other", "one_text.copies"
    ).alias("node", "partners")
    match_counts = (
        links.select(endpoints).groupBy("node").agg(F.sum("partners").alias("partners"))
    )
    joined = lookup(
        members,
        keep(texts.join(match_counts, "node", "left").fillna(0, ["partners"])),
        "digest",
        "left",
    )
    return joined.select(
        "doc_id",
        coalesce("size", lit(0)).alias("n_shingles"),
        when(col("size") > 0, col("head"))
        .otherwise(col("doc_id"))
        .alias("representative_id"),
        coalesce(col("copies") - 1 + col("partners"), lit(0)).alias("n_links"),
    )


def _build_threshold(shingle_words: int, similarity: float) -> JaccardThreshold:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 1."
        )
    return JaccardThreshold(Fraction(similarity).limit_denominator(10_000))


def _assign_similarity_groups(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    threshold = _build_threshold(shingle_words, similarity)
    docs = docs.select("doc_id", col("text").cast("string"))
    blocks = block_count(docs)
    with scratch(docs.sparkSession) as keep:
        nodes = keep(_build_nodes(docs, blocks, shingle_words, threshold))
        groups = _find_components(
            nodes.filter(col("tokens").isNotNull()).drop("digest"),
            blocks,
            threshold,
            keep,
        )

        members = keep(docs.select("doc_id", _text_digest()))
        texts = keep(_with_group(nodes.select("node", "digest", "size"), groups))
        members = keep(lookup(members, texts.drop("node"), "digest", "left"))
        representatives = keep(
            members.groupBy("group").agg(F.min("doc_id").alias("head"))
        )
        joined = lookup(members, representatives, "group", "left")
        size = coalesce("size", lit(0))
        component_id = when(size > 0, col("head")).otherwise(col("doc_id"))
        return stage(
            joined.select(
                "doc_id",
                "digest",
                size.alias("n_shingles"),
                component_id.alias("component_id"),
            )
        )


def _text_digest() -> Column:
    return unhex(sha2(col("text").cast("string"), 256)).alias("digest")


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        lookup(nodes, groups, "node", "left")
        .withColumn("group", coalesce("component", "node"))
        .drop("component")
    )


def _build_nodes(
    docs: DataFrame, blocks: int, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build one row per distinct text. ``tokens`` holds its sorted shared shingles, or null if it cannot match."""

    def get_texts(table: pa.Table) -> pa.Array:
        return arrays.whole(table["texts"]).flatten().cast(pa.binary()).sort()

    def build_shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        return distinct_per_text(
            *hash_shingles(words.hashes(), words.offsets, shingle_words)
        )

    def get_weighted_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, _ = build_shingle_sets(get_texts(table))
        return tokens, np.ones((len(tokens), 1))

    def build_block_nodes(table: pa.Table, totals: KeyLookup) -> pa.Table:
        texts = get_texts(table)
        tokens, text_ids = build_shingle_sets(texts)
        is_shared = totals(tokens) > 1
        sizes, shared_counts = (
            np.bincount(ids, minlength=len(texts))
            for ids in (text_ids, text_ids[is_shared])
        )
        is_candidate = (sizes > 0) & (shared_counts >= threshold.least_overlap(sizes))
        token_indices = np.flatnonzero(is_shared & is_candidate[text_ids])
        token_indices = token_indices[
            arrays.argsort_hashes(text_ids[token_indices].astype(np.uint64) << 32)
        ]
        packed = arrays.pack(
            tokens[token_indices],
            arrays.lengths_to_offsets(shared_counts * is_candidate),
        )
        row_indices = np.arange(len(texts))
        return pa.table(
            {
                "node": table["block"][0].as_py() << _PLACE_BITS | row_indices,
                "digest": [hashlib.sha256(text).digest() for text in texts.to_pylist()],
                "size": sizes,
                "slack": threshold.slack(sizes, shared_counts),
                "tokens": packed.take(pa.array(row_indices, mask=~is_candidate)),
            }
        )

    # Identical texts hash to the same block and are deduplicated map-side before the shuffle.
    by_block = docs.filter(col("text").isNotNull()).groupBy(
        assign_block(blocks, "text")
    )
    return with_totals(
        by_block.agg(collect_set("text").alias("texts")),
        blocks,
        get_weighted_keys,
        build_block_nodes,
        _NODES_SCHEMA,
    )


def _init_singleton_groups(sets: DataFrame) -> DataFrame:
    """Assign each set to its own group and bundle."""
    return sets.withColumns({"group": col("node"), "bundle": col("node") * _SEATS})


def _build_postings(
    bundled: DataFrame, blocks: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build the inverted index entries for each bundle."""

    def get_weighted_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return SignatureGenerator(table, threshold).weighted_keys()

    def build_entries(table: pa.Table, totals: KeyLookup) -> pa.Table:
        signatures = SignatureGenerator(table, threshold)
        return signatures.entries(totals(signatures.weighted_keys()[0]))

    return with_totals(
        bundled.select("*", assign_block(blocks, "bundle")),
        blocks,
        get_weighted_keys,
        build_entries,
        _POSTINGS_SCHEMA,
        np.uint64,
    )


def _find_components(
    sets: DataFrame,
    blocks: int,
    threshold: JaccardThreshold,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(node, component)`` for sets connected to a smaller node id, directly or transitively."""
    bundled = _init_singleton_groups(sets)
    entries = keep(_build_postings(bundled, blocks, threshold))
    pair_budget = entries.count()
    posting_lists = _find_cross_group_lists(entries)
    groups = bundled.select("node", col("group").alias("component")).limit(0)
    while not (
        links := keep(
            _verified(keep(_leader_pairs(entries)), bundled, blocks, threshold)
        )
    ).isEmpty():
        groups = connected_components(links.union(groups))
        bundled = _assign_bundles(_with_group(sets, groups), keep)
        entries = keep(_build_postings(bundled, blocks, threshold))
        posting_lists = keep(_find_cross_group_lists(entries))
        (num_pairs,) = posting_lists.agg(F.sum("pairs")).first()
        if num_pairs is None:
            return groups
        if num_pairs <= pair_budget:
            break
    entries = lookup(entries, posting_lists.select("list"), "list", "left_semi")
    candidates = keep(_pairs_across_groups(entries, bundled, threshold, keep))
    if candidates.isEmpty():
        return groups
    links = keep(
        _verified(
            candidates,
            bundled,
            max(blocks, _estimate_block_count(candidates, bundled)),
            threshold,
        )
    )
    return groups if links.isEmpty() else connected_components(links.union(groups))


def _assign_bundles(
    grouped: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    num_tokens = F.sum(greatest("size", lit(_LEAST_SET_TOKENS)))
    large_groups = keep(
        grouped.groupBy("group")
        .agg(ceil(num_tokens / _BUNDLE_TOKENS).alias("bundles"))
        .filter("bundles > 1")
    )
    bundle_index = pmod(xxhash64("node"), coalesce("bundles", lit(1)))
    overflow_bucket = -1 - shiftrightunsigned(
        xxhash64("group", floor(bundle_index / _SEATS)), 7
    )
    bundle_id = (
        when(bundle_index < _SEATS, col("group")).otherwise(overflow_bucket) * _SEATS
        + bundle_index % _SEATS
    )
    return (
        lookup(grouped, large_groups, "group", "left")
        .withColumn("bundle", bundle_id)
        .drop("bundles")
    )


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each bundle with two leaders from other groups: its most frequent one, and the one with the most slack.

    The leader of a posting list partition is its probe entry with the most slack, which is the most likely to match.
    """
    probe = when(col("probes"), struct("slack", "bundle", "group"))
    with_leader = entries.withColumn(
        "leader", F.max(probe).over(Window.partitionBy("list", "part"))
    )
    leaders = array_distinct(
        array(mode("leader.bundle"), max_by("leader.bundle", "leader.slack"))
    )
    bundle_leaders = (
        with_leader.filter("indexed AND leader.group != group")
        .groupBy("bundle")
        .agg(leaders.alias("chosen"))
    )
    return bundle_leaders.select(
        explode("chosen").alias("visitor"), col("bundle").alias("host")
    )


def _find_cross_group_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists that produce cross-group bundle pairs, with their count in ``pairs``."""
    num_probes, num_indexed = (
        count_if(role).cast("decimal(18, 0)") for role in ("probes", "indexed")
    )
    by_group = entries.groupBy("list", "group").agg(
        num_probes.alias("probers"), num_indexed.alias("members")
    )
    num_pairs = F.sum("probers") * F.sum("members") - F.sum(
        col("probers") * col("members")
    )
    return (
        by_group.groupBy("list").agg(num_pairs.alias("pairs")).filter(col("pairs") > 0)
    )


def _pairs_across_groups(
    entries: DataFrame,
    bundled: DataFrame,
    threshold: JaccardThreshold,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return candidate pairs of bundles from different groups that share a posting list and have enough slack.

    The smaller side becomes the ``visitor`` (probe side), which is shuffled to the ``host`` (build side).

    The bundles of a large group appear in nearly the same posting lists. The join therefore runs on buckets of
    bundles (``crate``) with a bitmask of occupied slots (``seats``). The masks are expanded into bundle ids only
    after aggregating all posting lists for each pair of buckets.

    Texts from the same template share many posting lists without matching. The Hamming distance between two
    individual sets' parity bitmaps is a lower bound on the number of tokens they differ in. This prunes most such
    pairs inside the join, before they are materialized or shuffled.
    """
    slot_bit = expr(f"shiftleft(1L, int(pmod(bundle, {_SEATS})))")
    buckets = keep(
        entries.groupBy(
            "list", "group", col("bundle").bitwiseAND(-_SEATS).alias("crate")
        ).agg(
            *(F.max(name).alias(name) for name in ("sets", "slack", "spare")),
            *(
                bit_or(when(col(role), slot_bit)).alias(role)
                for role in ("probes", "indexed")
            ),
        )
    )

    is_singleton = expr("sets = 1 AND (coalesce(probes, 0) | coalesce(indexed, 0)) = 1")
    singletons = (
        buckets.filter(is_singleton).select(col("crate").alias("bundle")).distinct()
    )
    bitmaps = keep(
        bundled.join(singletons, "bundle", "left_semi").select(
            col("bundle").alias("crate"), _parity_bitmap()
        )
    )
    buckets = lookup(buckets, bitmaps, "crate", "left").withColumn(
        "parity", when(is_singleton, col("parity"))
    )

    def select_join_side(name: str, role: str) -> DataFrame:
        entry = struct(
            "group",
            "crate",
            "sets",
            col(role).alias("seats"),
            "slack",
            "spare",
            "parity",
        )
        return buckets.filter(col(role).isNotNull()).select("list", entry.alias(name))

    hamming_sql = " + ".join(
        f"bit_count(prober.parity[{i}] ^ member.parity[{i}])"
        for i in range(_PARITY_BITS // 64)
    )
    joined = lookup(
        select_join_side("member", "indexed"),
        select_join_side("prober", "probes"),
        "list",
    )
    joined = joined.filter(
        "prober.group != member.group AND prober.spare + member.slack >= 0"
    )
    joined = joined.filter(
        f"{threshold.cost} * coalesce({hamming_sql}, 0) <= prober.slack + member.slack"
    )
    agg_template = "named_struct('sets', max({0}.sets), 'crate', {0}.crate, 'seats', bit_or({0}.seats)) AS {0}"
    agg_exprs = (expr(agg_template.format(name)) for name in ("prober", "member"))
    merged = joined.groupBy("prober.crate", "member.crate").agg(*agg_exprs)
    pairs = merged.select(
        least("prober", "member").alias("visitor"),
        greatest("prober", "member").alias("host"),
    )
    for name in pairs.columns:
        slots_sql = (
            f"filter(sequence(0, {_SEATS - 1}), seat -> getbit({name}.seats, seat) = 1)"
        )
        pairs = pairs.withColumn(
            name, explode(expr(f"transform({slots_sql}, seat -> {name}.crate + seat)"))
        )
    return pairs


def _parity_bitmap() -> Column:
    """Return a bitmap with one bit per hash range, set if an odd number of the set's ``tokens`` fall in that range."""

    @arrow_udf("array<bigint>")
    def compute_parity(sets: pa.Array) -> pa.Array:
        bitmaps = [np.zeros(0, np.int64)]
        for tokens, offsets in (
            arrays.unpack(batch, np.uint64) for batch in iter_text_batches(sets)
        ):
            bits = np.zeros((len(offsets) - 1, _PARITY_BITS), bool)
            np.logical_xor.at(
                bits,
                (arrays.owners(offsets), arrays.hash_range(tokens, _PARITY_BITS)),
                True,
            )
            bitmaps.append(np.packbits(bits).view(np.int64))
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * (_PARITY_BITS // 64), np.concatenate(bitmaps)
        )

    return compute_parity("tokens").alias("parity")


def _estimate_block_count(pairs: DataFrame, bundled: DataFrame) -> int:
    """Estimate the blocks needed for the probe side of all pairs, which may have far more tokens than the corpus."""
    probe_counts = pairs.groupBy(col("visitor").alias("bundle")).count()
    (num_tokens,) = (
        bundled.join(probe_counts, "bundle")
        .agg(F.sum(col("size") * col("count")))
        .first()
    )
    return math.ceil((num_tokens or 0) / block_bytes(pairs.sparkSession))


def _verified(
    pairs: DataFrame, bundled: DataFrame, blocks: int, threshold: JaccardThreshold
) -> DataFrame:
    """Verify ``(visitor, host)`` bundle pairs and return the pairs of groups they connect."""

    def verify_block(sets: pa.Table) -> pa.Table:
        sets, links = sets.sort_by("bundle"), set()
        offsets = arrays.run_offsets(sets["bundle"].to_numpy()).tolist()
        bundles = {
            sets["bundle"][start].as_py(): sets[start:end]
            for start, end in zip(offsets, offsets[1:])
        }
        for build_rows in (
            rows for rows in bundles.values() if len(rows["visitors"][0])
        ):
            matrix = TokenSetMatrix(build_rows, threshold)
            for probe_rows in map(bundles.get, build_rows["visitors"][0].as_py()):
                link = probe_rows["group"][0].as_py(), build_rows["group"][0].as_py()
                if link not in links and matrix.links_to(probe_rows):
                    links.add(link)
        return pa.table(
            list(np.array(sorted(links), np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    replicated = _replicate_to_blocks(
        pairs, bundled.select("bundle", "group", "slack", "tokens"), blocks
    )
    return replicated.groupBy("block").applyInArrow(
        verify_block, "one bigint, other bigint"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, blocks: int, threshold: JaccardThreshold
) -> DataFrame:
    """Verify single-set ``(visitor, host)`` pairs and return the matching nodes with intersection and union sizes."""

    def verify_block(table: pa.Table) -> pa.Table:
        probe_ids = arrays.whole(table["visitors"])
        table = table.drop("visitors").combine_chunks()
        results = []
        indices = arrays.index_in(probe_ids.flatten(), table["bundle"].to_numpy())
        offsets = probe_ids.offsets.to_numpy()
        for i in np.flatnonzero(np.diff(offsets)):
            build_row = table.slice(i, 1)
            probe_rows = table.take(indices[offsets[i] : offsets[i + 1]])
            n_shared = TokenSetMatrix(build_row, threshold).overlaps(
                *arrays.unpack(probe_rows["tokens"], np.uint64)
            )[:, 0]
            n_union = (
                build_row["size"].to_numpy() + probe_rows["size"].to_numpy() - n_shared
            )
            endpoints = {
                "one": probe_rows["node"],
                "other": pa.repeat(build_row["node"][0], len(probe_rows)),
            }
            results.append(
                pa.table({**endpoints, "n_shared": n_shared, "n_union": n_union})
            )
        overlaps = pa.concat_tables(results).combine_chunks()
        min_overlap = threshold.least_overlap(overlaps["n_union"].to_numpy())
        return overlaps.filter(overlaps["n_shared"].to_numpy() >= min_overlap)

    replicated = _replicate_to_blocks(
        pairs, sets.select("bundle", "node", "size", "slack", "tokens"), blocks
    )
    return replicated.groupBy("block").applyInArrow(
        verify_block, "one bigint, other bigint, n_shared bigint, n_union bigint"
    )


def _replicate_to_blocks(
    pairs: DataFrame, bundled: DataFrame, blocks: int
) -> DataFrame:
    """Replicate each bundle once per ``block`` that needs it, with the bundles that probe it there in ``visitors``."""
    replica_counts = (
        pairs.groupBy("host")
        .agg(ceil(count("*") / _PROBES_PER_TASK).alias("copies"))
        .filter("copies > 1")
    )
    block = assign_block(blocks, "host", pmod(xxhash64("visitor"), col("copies")))
    endpoints = stack(lit(2), "host", "visitor", "visitor", lit(None)).alias(
        "bundle", "guest"
    )
    assignments = lookup(pairs, replica_counts, "host", "left").select(block, endpoints)
    block_bundles = assignments.groupBy("block", "bundle").agg(
        collect_set("guest").alias("visitors")
    )
    return lookup(block_bundles, bundled, "bundle", small=False)
