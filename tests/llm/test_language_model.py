from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    SMALL_BLOCK_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_generated_documents,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm import language_model
from tonewire.llm.language_model import LanguageModel
from tonewire.llm.maxent import BRANCHING_FACTOR, Tokens, WordTree
from tonewire.llm.queries import language_model_scores
from tonewire.settings import session_settings


def tokens(text):
    return [*split(text), None]


def unigram_scores(training, texts):
    counts = Counter(token for text in training for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_tokens in map(tokens, texts):
        yield len(doc_tokens), sum(t in counts for t in doc_tokens), sum(
            math.log10((counts[t] + 0.1) / total) for t in doc_tokens
        )


def generate_trigram_text(rng, matching=True):
    """Generate trigrams with a random middle word. If `matching`, the first word determines the third."""
    first_ids = rng.choices(range(10), k=30)
    last_ids = first_ids if matching else rng.sample(first_ids, len(first_ids))
    return " ".join(
        f"Open{first} {rng.randrange(400)}w close{last}"
        for first, last in zip(first_ids, last_ids)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [generate_trigram_text(rng) for _ in range(600)] + [None, "", "once"]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.train(
        create_documents_df(spark, list(enumerate(training))), hash_rows=1 << 16
    )


def test_token_counts_and_base_scores_on_edge_cases(spark, model, training):
    docs = [
        *enumerate(training[:40] + EDGE_CASE_TEXTS),
        (None, "once TWICE"),
        (None, "once TWICE"),
    ]
    with session_settings(spark, SMALL_BLOCK_CONF):
        scored_df = model.score(
            with_conflicting_columns(
                create_documents_df(spark, docs), "score", "n_known"
            )
        )
        actual = rows(
            scored_df.select(
                "doc_id", "n_tokens", "n_known", "base_score", "`a.b`", "score"
            )
        )
    expected_scores = unigram_scores(training, [text for _, text in docs])
    assert_same_rows(
        [row[:-1] for row in actual],
        [(doc[0], *stats, "extra") for doc, stats in zip(docs, expected_scores)],
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def iter_softmax_steps(maxent, text, ranks):
    """Yield the weight row indices, branch probabilities and target branch at each node on each token's tree path."""
    for history, rank in zip(Tokens.of(pa.array([text])).histories().T.tolist(), ranks):
        path = maxent.tree.paths(np.array([rank]))
        for node, branch in (
            divmod(step, BRANCHING_FACTOR) for step in path.steps.tolist()
        ):
            hashes = ((feature + int(path.names[node])) % 2**64 for feature in history)
            weight_rows = [
                (value >> 32) * len(maxent.weights) >> 32 for value in hashes
            ]
            unnormalized = path.shares[node] * np.exp(
                maxent.weights[weight_rows].sum(axis=0, dtype=np.float64)
            )
            yield weight_rows, unnormalized / unnormalized.sum(), branch


def get_token_ranks(model, text):
    rank_by_key = dict(rows(model.vocabulary))
    return [
        rank_by_key.get(key, 0)
        for key in Tokens.of(pa.array([text])).keys.view(np.int64).tolist()
    ]


def test_scores_match_reference_implementation(spark, model, training):
    texts = [training[0], "open1 unheard close1", ""]
    oov_prob = 0.1 / (model.train_tokens + 0.1 * (model.distinct_tokens + 1))
    for doc_id, score in rows(
        model.score(create_documents_df(spark, list(enumerate(texts))))[
            "doc_id", "score"
        ]
    ):
        ranks = get_token_ranks(model, texts[doc_id])
        probs = [
            branch_probs[branch]
            for _, branch_probs, branch in iter_softmax_steps(
                model.maxent, texts[doc_id], ranks
            )
        ]
        probs += [1 - oov_prob if rank else oov_prob for rank in ranks]
        assert score == pytest.approx(sum(map(math.log10, probs)), rel=1e-5)


def test_batch_update_matches_reference_gradient(model, training):
    ranks = get_token_ranks(model, training[1])
    gradient = np.zeros(model.maxent.weights.shape)
    update_counts = Counter()
    for weight_rows, branch_probs, branch in iter_softmax_steps(
        model.maxent, training[1], ranks
    ):
        np.add.at(
            gradient, weight_rows, np.eye(BRANCHING_FACTOR)[branch] - branch_probs
        )
        update_counts.update(weight_rows)
    for row, count in update_counts.items():
        gradient[row] /= (
            math.sqrt(model.maxent.uses[row] + count + 30) / 0.5 + count / 2
        )
    learner = model.maxent.copy()
    learner.learn(Tokens.of(pa.array([training[1]])), np.array(ranks), 0.5)
    assert max(update_counts.values()) > 1 and np.allclose(
        learner.weights - model.maxent.weights, gradient, atol=1e-6
    )


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 10**6), st.integers(1, 3000), min_size=1, max_size=8
    ),
    st.data(),
)
def test_path_probability_equals_unigram_probability_regardless_of_batch(
    words_by_count, data
):
    counts, n_words = np.array(sorted(words_by_count.items(), reverse=True)).T
    tree = WordTree(counts, np.append(0, n_words.cumsum()) + 1)
    ranks = np.arange(1, n_words.sum() + 1)
    paths = tree.paths(ranks)
    path_probs = np.multiply.reduceat(
        paths.shares.take(paths.steps).astype(float), paths.offsets[:-1]
    )
    assert np.allclose(
        path_probs, counts.repeat(n_words) / (counts @ n_words), rtol=1e-5, atol=0
    )

    word_index = data.draw(st.integers(0, len(ranks) - 1))
    single_path = tree.paths(ranks[[word_index]])
    steps = paths.steps[paths.offsets[word_index] : paths.offsets[word_index + 1]]
    assert np.array_equal(
        single_path.steps % BRANCHING_FACTOR, steps % BRANCHING_FACTOR
    )
    assert np.array_equal(single_path.names, paths.names[steps // BRANCHING_FACTOR])
    assert np.array_equal(single_path.shares, paths.shares[steps // BRANCHING_FACTOR])


def test_unpickled_model_copy_has_canonical_dtypes_for_fast_scatter(model):
    learner = pickle.loads(pickle.dumps(model.maxent)).copy()
    assert learner.uses.dtype is np.dtype(
        np.uint32
    ) and learner.weights.dtype is np.dtype(np.float32)


def test_learns_skip_gram_feature(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (0, generate_trigram_text(random.Random(1))),
            (1, generate_trigram_text(random.Random(1), matching=False)),
        ],
    )
    (_, base_score, matching_score), (_, _, shuffled_score) = sorted(
        rows(model.score(docs_df)["doc_id", "base_score", "score"])
    )
    assert matching_score > base_score + 50 and matching_score > shuffled_score + 20


@pytest.mark.parametrize("one, other", [("york", "yoga"), ("мир", "мост")])
def test_context_distinguishes_rare_words_with_shared_prefix(spark, one, other):
    frequent_words = " ".join(f"w{i}" for i in range(300))
    texts = [frequent_words] * 60 + [f"new {one}", f"hot {other}"] * 50
    model = LanguageModel.train(
        create_documents_df(spark, list(enumerate(texts))), hash_rows=1 << 16, steps=1
    )
    # Pad with out-of-vocabulary words so the end-of-text score does not depend on the word pair.
    pairs = [
        f"{first} {second} ? ?" for first in ("new", "hot") for second in (one, other)
    ]
    scores = dict(
        rows(
            model.score(create_documents_df(spark, list(enumerate(pairs))))[
                "doc_id", "score"
            ]
        )
    )
    assert scores[0] > scores[1] + 0.5 and scores[3] > scores[2] + 0.5


def test_unknown_words_score_below_shuffled_known_words(spark, model):
    docs_df = create_documents_df(
        spark, [(0, "close1 close2 7w open3"), (1, "qq ww ee rr")]
    )
    (_, known_score), (_, unknown_score) = sorted(
        rows(model.score(docs_df)["doc_id", "score"])
    )
    assert unknown_score < known_score


@pytest.mark.parametrize("history", ["", "open3 7w", "never seen"])
def test_probabilities_sum_to_one(model, training, history):
    counts = Counter(token for text in training for token in tokens(text))
    continuations = Tokens.of(pa.array([f"{history} {word or ''}" for word in counts]))
    positions = continuations.offsets[:-1] + len(history.split())
    target_ranks = np.zeros(len(continuations.keys), np.int64)
    rank_by_key = dict(rows(model.vocabulary))
    target_ranks[positions] = [
        rank_by_key[key]
        for key in continuations.keys[positions].view(np.int64).tolist()
    ]
    assert (
        10 ** model.maxent.log10_probabilities(continuations, target_ranks)[positions]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_distributed_training_is_independent_of_partitioning(
    spark, training, monkeypatch
):
    monkeypatch.setattr(language_model, "_WORKER_BYTES", 70_000)
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    docs_df = create_documents_df(spark, list(enumerate(training)))
    original_model, repartitioned_model = (
        LanguageModel.train(df, hash_rows=1 << 14, steps=1)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(
        original_model.maxent.weights, repartitioned_model.maxent.weights
    )
    ((base_score, score),) = rows(
        original_model.score(
            create_documents_df(spark, [(0, generate_trigram_text(random.Random(1)))])
        )["base_score", "score"]
    )
    assert score > base_score + 30


def test_empty_inputs(spark, model):
    assert model.score(create_documents_df(spark, [])).collect() == []
    untrained_model = LanguageModel.train(
        create_documents_df(spark, []), hash_rows=64, steps=1
    )
    assert rows(untrained_model.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, "a b", 3, 0, 0.0, 0.0)
    ]


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark):
    docs = load_generated_documents(spark, "sf0.01")
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs]
    training = [
        text for (_, text), is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    n_train_tokens = sum(len(tokens(text)) for text in training)
    scores = unigram_scores(training, [text for _, text in docs])
    expected = [
        (doc[0], is_held_out, *counts, n_train_tokens, base_score)
        for doc, is_held_out, (*counts, base_score) in zip(docs, held_out_mask, scores)
    ]
    actual = rows(language_model_scores(spark, data_dir("sf0.01")))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert np.mean([row[6] > row[5] for row in actual if row[1]]) > 0.9
