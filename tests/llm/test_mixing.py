from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, split, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, data_dir, rows
from tonewire.llm.mixing import draw_counts, mix_sources, permute_indices
from tonewire.llm.queries import mixed_sources
from tonewire.settings import session_settings

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
SOURCE_WEIGHTS = {"web": 1, "books": 2, None: 1, "tiny": 5}


def compute_expected_targets(source_sizes, weights, max_epochs=3):
    """Allocate tokens by weight, capping each source at `max_epochs` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in source_sizes if source not in capped]
        tokens_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.get(source, 0) for source in uncapped
        )
        allocations = {
            source: tokens_per_weight * weights.get(source, 0) for source in uncapped
        }
        newly_capped = {
            source: max_epochs * source_sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * source_sizes[source]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def numbered():
    """Return documents whose tokens encode their document ID and position. Over half belong to one source."""
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "unweighted"], [6, 2, 1, 1], k=300) + [
        "tiny"
    ]
    return [
        (
            doc_id,
            source,
            [1000 * doc_id + position for position in range(rng.randrange(1, 90))],
        )
        for doc_id, source in enumerate(sources)
    ]


def build_mix(spark, docs, **options):
    docs_df = spark.createDataFrame(
        docs, "doc_id bigint, source string, ids array<int>"
    )
    return mix_sources(
        docs_df,
        SOURCE_WEIGHTS,
        "ids",
        **{"block_tokens": 16, "shard_blocks": 10, **options},
    )


@pytest.fixture(scope="module")
def mix(spark, numbered):
    return build_mix(spark, numbered)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 65, 1000])
def test_each_key_produces_a_pseudorandom_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 64
        or max(abs(np.corrcoef([first, second, np.arange(size)])[0, 1:])) < 0.35
    )


def test_shard_counts_are_multinomial_and_never_exceed_available():
    rng = np.random.default_rng(0)
    counts = np.array(
        [draw_counts(rng, 100, np.array([70_000, 20_000, 10_000])) for _ in range(4000)]
    )
    assert counts.mean(axis=0) == pytest.approx([70, 20, 10], rel=0.02)
    assert counts.var(axis=0) == pytest.approx([21, 16, 9], rel=0.1)
    assert draw_counts(rng, 6, np.array([1, 0, 5])).tolist() == [1, 0, 5]


def test_each_source_meets_token_target_and_repeats_evenly(mix, numbered):
    source_sizes = Counter()
    source_by_doc_id = {doc_id: source for doc_id, source, _ in numbered}
    for _, source, tokens in numbered:
        source_sizes[source] += len(tokens)
    targets = compute_expected_targets(source_sizes, SOURCE_WEIGHTS)
    token_counts = Counter(
        token for row in mix.tokens().collect() for token in row.tokens
    )
    assert (
        targets["tiny"] == 3 * source_sizes["tiny"]
        and targets["web"] < source_sizes["web"]
        and targets["unweighted"] == 0
    )
    for source in source_sizes:
        counts = [
            token_counts[token]
            for _, doc_source, tokens in numbered
            if doc_source == source
            for token in tokens
        ]
        assert (
            abs(sum(counts) - targets[source]) <= 0.5
            and max(counts) - min(counts) <= 1
            and max(counts) <= 3
        )
    expected = [
        (
            doc_id,
            source,
            len(tokens),
            source_sizes[source],
            float(targets[source]),
            sum(token_counts[token] for token in tokens),
        )
        for doc_id, source, tokens in numbered
    ]
    assert_same_rows(rows(mix.usage()), expected)
    for block in mix.tokens().collect():
        assert [token // 1000 for token in block.tokens] == np.repeat(
            block.doc_ids, block.lengths
        ).tolist()
        assert {source_by_doc_id[doc_id] for doc_id in block.doc_ids} == {block.source}


def test_blocks_and_shards_are_full_and_sources_are_interleaved(mix):
    shards = defaultdict(dict)
    partial_block_counts = Counter()
    for block in mix.blocks.collect():
        shards[block.shard][block.slot] = block.source
        partial_block_counts[block.source, block.epoch] += (
            sum(span.length for span in block.spans) != 16
        )
    assert max(partial_block_counts.values()) == 1
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 64
    assert all(
        sorted(slots) == list(range(len(slots))) and 9 <= len(slots) <= 11
        for slots in shards.values()
    )
    assert np.mean([len(set(slots.values())) for slots in shards.values()]) > 2.5


def test_mix_depends_on_seed_but_not_row_order_or_join_strategy(spark, mix, numbered):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            rows(build_mix(spark, numbered[::-1]).tokens()), rows(mix.tokens())
        )
    assert Counter(rows(build_mix(spark, numbered, seed=1).usage())) != Counter(
        rows(mix.usage())
    )


def test_preserves_words_in_edge_case_texts(spark):
    docs = [
        *((n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, None, "Two rows")] * 2,
        (9, "empty", ""),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        "size",
        "target",
        "taken",
        "content",
        "weight",
    )
    mixed = mix_sources(
        docs_df,
        {"a": 1, None: 1, "empty": 1},
        budget=9,
        max_epochs=2,
        block_tokens=1000,
    )
    tokenized_docs = [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, _, text in docs
    ]
    expected = [
        (doc_id, len(words), 2 * len(words))
        for (doc_id, _, _), words in zip(docs, tokenized_docs)
    ]
    assert_same_rows(rows(mixed.usage().select("doc_id", "size", "taken")), expected)
    assert Counter(
        word for block in mixed.tokens().collect() for word in block.tokens
    ) == Counter(sum(tokenized_docs, []) * 2)


def test_empty_input(spark):
    mixed = mix_sources(spark.createDataFrame([], DOCUMENTS_SCHEMA), SOURCE_WEIGHTS)
    assert mixed.usage().collect() == mixed.tokens().collect() == []


def test_query_meets_token_targets_with_cyclic_weights(spark):
    docs = rows(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select(
            "doc_id", "source", "text"
        )
    )
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, source, text in docs:
        source_sizes[source] += len(split(text))
    targets = compute_expected_targets(
        source_sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))},
    )
    actual = rows(mixed_sources(spark, data_dir("sf0.001")))
    expected = [
        (doc_id, len(split(text)), source_sizes[source], float(targets[source]))
        for doc_id, source, text in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, _, _, n_sampled, source in actual:
        assert 0 <= n_sampled <= 3 * size
        sampled_by_source[source] += n_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
