from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SMALL_BLOCK_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, data_dir, rows
from tonewire.catalog import read_sql
from tonewire.llm import arrays, jaccard
from tonewire.llm.jaccard import (
    drop_near_duplicates,
    similarity_groups,
    similarity_join,
)
from tonewire.llm.pigeonhole import SignatureGenerator, JaccardThreshold
from tonewire.llm.queries import near_duplicate_groups
from tonewire.settings import session_settings


def links(sets, similarity):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= similarity * len(left | right)
    }


def build_shingle_sets(docs, shingle_size):
    tokenized_docs = [split(text) for _, text in docs]
    return [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]


def brute_force_similarity_groups(docs, shingle_size, similarity):
    shingle_sets = build_shingle_sets(docs, shingle_size)
    groups = list(range(len(docs)))
    for i, j in links(shingle_sets, similarity):
        groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(docs, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return [
        (doc[0], len(shingles), min(ids_by_group[group], default=None))
        for doc, shingles, group in zip(docs, shingle_sets, groups)
    ]


@pytest.mark.parametrize(
    "similarity", [Fraction(3, 4), Fraction(1, 3), Fraction(9, 10), Fraction(1)]
)
def test_every_similar_pair_shares_a_posting_list(similarity):
    rng, token_sets = random.Random(1), []
    for size in (1, 2, 3, 4, 7, 8, 15, 16, 17, 31, 33, 64, 130):
        pool = rng.sample(range(10_000), size + size // 4 + 1)
        token_sets += [
            set(rng.sample(pool, rng.randint(max(size * 3 // 4, 1), len(pool))))
            for _ in range(25)
        ]
    threshold = JaccardThreshold(similarity)
    sizes = np.array([len(tokens) for tokens in token_sets])
    token_hashes = [
        np.sort(arrays.mix64(np.array(list(tokens)) + 1)).tobytes()
        for tokens in token_sets
    ]
    ids = range(len(token_sets))
    slack = threshold.slack(sizes, sizes)
    table = pa.table(
        {
            "bundle": ids,
            "group": ids,
            "size": sizes,
            "slack": slack,
            "tokens": token_hashes,
        }
    )
    generator = SignatureGenerator(table, threshold)
    keys, weights = generator.weighted_keys()
    _, key_indices = arrays.distinct(keys)
    entries = generator.entries(
        np.stack(
            [np.bincount(key_indices, column)[key_indices] for column in weights.T],
            axis=1,
        )
    )
    candidates = entries.filter(entries["probes"]).join(
        entries.filter(entries["indexed"]), "list", right_suffix="2"
    )
    pairs = (
        candidates.filter(
            np.asarray(candidates["spare"]) >= -np.asarray(candidates["slack2"])
        )
        .select(["bundle", "bundle2"])
        .to_pylist()
    )
    assert (
        set()
        < links(token_sets, similarity)
        <= {tuple(sorted(pair.values())) for pair in pairs}
    )


@pytest.mark.parametrize(
    "size, similarity, bundle_tokens", [(5, 0.75, 1 << 16), (1, 0.8, 20)]
)
def test_similarity_groups_match_brute_force(
    spark, monkeypatch, size, similarity, bundle_tokens
):
    monkeypatch.setattr(jaccard, "_BUNDLE_TOKENS", bundle_tokens)
    rng, texts = random.Random(size), []
    for n_words in (3, 6, 9, 20, 36, 70, 130, 400):
        original = chained = generate_prose(rng, n_words)
        texts += [
            edited(rng, original, rng.randint(0, 1 + n_words // 20), 2)
            for _ in range(14)
        ]
        texts += [chained := edited(rng, chained, 1 + n_words // 50) for _ in range(10)]
        texts += [
            f"{original} {generate_prose(rng, rng.randint(0, n_words // 2))}".upper()
            for _ in range(6)
        ]
    texts += [
        generate_prose(rng, rng.randint(4, 14), 14) for _ in range(150)
    ] + 2 * EDGE_CASE_TEXTS
    docs = [
        *zip(rng.sample(range(-50, 1000), len(texts)), texts),
        (None, texts[40]),
        (None, "alone"),
        (7, texts[99]),
    ]
    with session_settings(spark, SMALL_BLOCK_CONF):
        actual = rows(
            similarity_groups(
                with_conflicting_columns(create_documents_df(spark, docs), "size"),
                size,
                similarity,
            )
        )
    assert_same_rows(
        actual, brute_force_similarity_groups(docs, size, Fraction(str(similarity)))
    )


def test_similarity_join_returns_all_links_and_link_counts(spark):
    rng = random.Random(4)
    texts = ["a b c d e f g h", "a b c d e f g", "A  b c d e f g"]
    for n_words in (6, 40, 130, 400):
        original = generate_prose(rng, n_words)
        texts += [original] * 3 + [
            edited(rng, original, rng.randint(1, 1 + n_words // 30), 2)
            for _ in range(25)
        ]
    texts += 2 * EDGE_CASE_TEXTS
    docs = [*zip(rng.sample(range(-50, 1000), len(texts)), texts), (None, texts[0])]
    docs.append(docs[1])
    shingle_sets = build_shingle_sets(docs, 5)
    similar_pairs = links(shingle_sets, Fraction(3, 4))
    canonical_ids = [
        min(
            other_id
            for other_id, other_text in docs
            if other_text == text and other_id is not None
        )
        for _, text in docs
    ]
    link_stats = {
        (
            *sorted((canonical_ids[i], canonical_ids[j])),
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in similar_pairs
    }
    expected_members = [
        (
            doc_id,
            len(shingle_sets[i]),
            canonical_ids[i] if shingle_sets[i] else doc_id,
            sum(i in pair for pair in similar_pairs),
        )
        for i, (doc_id, _) in enumerate(docs)
    ]
    with session_settings(spark, SMALL_BLOCK_CONF):
        result = similarity_join(
            with_conflicting_columns(
                create_documents_df(spark, docs), "n_links", "similarity"
            )
        )
    assert_same_rows(
        rows(result.links),
        [(*link, link[2] / link[3]) for link in link_stats if link[0] != link[1]],
    )
    assert_same_rows(rows(result.members), expected_members)


def test_large_near_duplicate_group_requires_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    comparison_counts = []
    original_verify = jaccard._verified
    original = generate_prose(rng, 200)
    template = generate_prose(rng, 160)
    texts = [edited(rng, original, 1) for _ in range(500)] + [
        f"{template} {generate_prose(rng, 45)}" for _ in range(500)
    ]
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: comparison_counts.append(args[0].count())
        or original_verify(*args),
    )
    actual = dict(
        rows(
            similarity_groups(create_documents_df(spark, list(enumerate(texts)))).drop(
                "n_shingles"
            )
        )
    )
    assert actual == {doc_id: 0 if doc_id < 500 else doc_id for doc_id in range(1000)}
    assert sum(comparison_counts) < 20 * 500


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    docs = [
        (3, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (2, "a b c d e f g"),
        (5, "a b c d e f"),
    ]
    docs += [(6, None), (7, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, docs))
    )
    assert sorted(rows(deduplicated_df.select("doc_id", "key", "`a.b`"))) == [
        (n, "extra", "extra") for n in (2, 5, 6, 7)
    ]


def test_empty_input(spark):
    assert similarity_groups(create_documents_df(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(create_documents_df(spark, []))] == [
        [],
        [],
    ]


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    result_df = near_duplicate_groups(spark, input_dir)
    assert_matches_sql(
        result_df, "near_duplicate_groups", input_dir, lambda: read_sql("tonewire.llm")
    )
    assert not result_df.filter("doc_id != component_id").isEmpty()


def test_templated_texts_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_find_pairs = jaccard._pairs_across_groups

    def spy_find_pairs(*args):
        pairs_df = original_find_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_pairs_across_groups", spy_find_pairs)
    filled_templates = (
        [f"slot{rng.randrange(10)}" if i % 16 == 8 else f"w{i}" for i in range(200)]
        for _ in range(600)
    )
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(filled_templates)]
    assert_same_rows(
        rows(similarity_groups(create_documents_df(spark, docs))),
        brute_force_similarity_groups(docs, 5, Fraction(3, 4)),
    )
    assert 0 < candidate_counts[0] < 2 * len(docs)
