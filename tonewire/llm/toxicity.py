"""Toxicity detection: find toxic passages in each document as maximal-scoring segments of word log-odds.

A word's score is its log-odds of appearing in a toxic rather than a clean document, smoothed with Dirichlet priors,
minus a small penalty. Most words therefore score below zero, and only passages dense in toxic words (a few strong
ones or many mild ones) accumulate a high score. The maximum score a clean text reaches by chance follows an
extreme-value distribution and grows with the log of its length (Karlin and Altschul). Passages are tested for
significance against that distribution, so a short insult is still detected in a long text and a text is not flagged
just for being long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when
from pyspark.sql.pandas.types import from_arrow_schema

from tonewire.llm import arrays
from tonewire.llm.dirichlet import shrunk_log_odds
from tonewire.llm.examples import (
    NUM_FOLDS,
    labelled_examples,
    sigmoid,
    with_duplicate_weights,
)
from tonewire.llm.tasks import (
    Columns,
    compute_text_metrics,
    broadcast_model,
    with_struct_fields,
)
from tonewire.llm.words import PUNCTUATION_TABLE, TokenizedTexts, distinct_per_text
from tonewire.sources.storage import scratch, stage

_PREDICTION_SCHEMA = """
    score double, predicted int, passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>
"""
_SEGMENT_SCORES_SCHEMA = pa.schema(
    {
        "scores": pa.list_(pa.float64()),
        "words": "int64",
        "label": "int32",
        "weight": "float64",
    }
)

# Scores for the whole vocabulary are broadcast to every task. Training raises if the vocabulary exceeds this size.
_MAX_WORDS = 4_000_000

# A passage is significant if the probability of a clean text of the same length scoring as high is below this level.
_SIGNIFICANCE_LEVEL = 0.05

# Lower bound on the calibration slope, so evidence raises the score even with too few examples to learn that it should.
_MIN_SLOPE = 0.5


class Segments(NamedTuple):
    """Segments in text order, as parallel arrays of text index, first and last word index, and score."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


def find_maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int]]:
    """Find all maximal-scoring segments with the linear-time Ruzzo-Tompa algorithm.

    The arguments are the cumulative sums just before and just after each positive score. Each segment is returned
    as the indices of its first and last positive score.
    """
    stack: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first, stack_idx = last, len(stack) - 1
        while True:
            while (
                stack_idx >= 0
                and sums_before[stack[stack_idx][0]] >= sums_before[first]
            ):
                stack_idx = stack[stack_idx][2]
            if stack_idx < 0 or sums_after[stack[stack_idx][1]] >= sums_after[last]:
                break
            first, _, prev_idx = stack[stack_idx]
            del stack[stack_idx:]
            stack_idx = prev_idx
        stack.append((first, last, stack_idx))
    return [segment[:2] for segment in stack]


@dataclass(frozen=True)
class WordScores:
    """Sorted vocabulary hashes and their scores. The extra last score is for out-of-vocabulary words."""

    words: np.ndarray
    scores: np.ndarray

    def of(self, tokens: TokenizedTexts) -> np.ndarray:
        unique_hashes, inverse_indices = arrays.distinct(tokens.hashes())
        vocab_indices = np.searchsorted(self.words, unique_hashes)
        in_vocab = vocab_indices < len(self.words)
        in_vocab[in_vocab] = (
            self.words[vocab_indices[in_vocab]] == unique_hashes[in_vocab]
        )
        return self.scores[np.where(in_vocab, vocab_indices, -1)].astype(np.float64)[
            inverse_indices
        ]

    def segments(self, tokens: TokenizedTexts) -> Segments:
        scores = self.of(tokens)
        positions = np.flatnonzero(scores > 0)
        sums_after = np.cumsum(scores)[positions]
        text_indices = arrays.find_parent_indices(tokens.offsets, positions)
        sums_before = sums_after - scores[positions]
        offsets = arrays.run_offsets(text_indices).tolist()
        spans = []
        for start, end in zip(offsets, offsets[1:]):
            text_spans = find_maximal_segments(
                sums_before[start:end].tolist(), sums_after[start:end].tolist()
            )
            spans += [(start + first, start + last) for first, last in text_spans]
        firsts, lasts = np.array(spans, np.int64).reshape(-1, 2).T
        return Segments(
            text_indices[firsts],
            positions[firsts],
            positions[lasts],
            sums_after[lasts] - sums_before[firsts],
        )


@dataclass(frozen=True)
class Calibration:
    """Null distribution of segment scores and logistic calibration of document scores.

    A clean text of ``n`` words is expected to have ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    ``slope`` and ``intercept`` map the evidence from a document's significant segments to log-odds.
    """

    rate: float
    decay: float
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        text_indices: np.ndarray,
        scores: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Calibration:
        """Fit a Gumbel distribution to the clean texts' top segment scores, then a logistic curve to all labels."""
        max_scores = np.zeros(len(labels))
        np.maximum.at(max_scores, text_indices, scores)
        max_scores, exposures, clean_weights = (
            column[labels == 0] for column in (max_scores, lengths * weights, weights)
        )
        # The distribution only holds in the tail, so fit the excess over the median chance score. Log-odds of
        # independent words have a decay of 1, which serves as the prior; word burstiness lowers it.
        median = (
            np.quantile(
                max_scores,
                0.5,
                method="inverted_cdf",
                weights=clean_weights * (max_scores > 0),
            )
            if max_scores.any()
            else 0.0
        )
        excess = np.maximum(max_scores - median, 0)
        decays = np.geomspace(0.05, 1, 64)
        exceedances = clean_weights @ (excess > 0) + 1
        rates = exceedances / np.array(
            [exposures @ np.exp(-decay * excess) + 1 for decay in decays]
        )
        best_idx = np.argmax(
            exceedances * np.log(rates * decays) - decays * (clean_weights @ excess + 1)
        )
        null_model = cls(
            float(rates[best_idx] * np.exp(decays[best_idx] * median)),
            float(decays[best_idx]),
        )

        features = np.column_stack(
            [null_model.evidence(text_indices, scores, lengths), np.ones(len(labels))]
        )
        toxic_total = weights @ labels
        clean_total = clean_weights.sum()
        targets = np.where(
            labels == 1, (toxic_total + 1) / (toxic_total + 2), 1 / (clean_total + 2)
        )
        coefs = np.zeros(2)
        for _ in range(50):
            probabilities = sigmoid(features @ coefs)
            hessian = (
                features.T * weights * probabilities * (1 - probabilities)
            ) @ features + 0.01 * np.eye(2)
            step = np.linalg.solve(
                hessian,
                features.T @ (weights * (targets - probabilities)) - 0.01 * coefs,
            )
            coefs += step / max(1, np.abs(step).max())
        return replace(
            null_model,
            slope=max(float(coefs[0]), _MIN_SLOPE),
            intercept=float(coefs[1]),
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log of the expected count of segments scoring as high in a clean text of that length.

        The distribution assumes long texts, so the result is adjusted never to exceed the segment's own log-odds,
        however short the text.
        """
        return self.decay * scores - np.log1p(self.rate * lengths)

    def evidence(
        self, text_indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return ``log1p`` of the sum of the positive ``surprise`` values of each text's segments."""
        return np.log1p(
            np.bincount(
                text_indices,
                np.maximum(self.surprise(scores, lengths[text_indices]), 0),
                len(lengths),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of word scores and their calibration."""

    word_scores: WordScores
    calibration: Calibration

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 50_000,
        penalty: float = 0.25,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` of the ``labelled_examples``, with near duplicates sharing one weight.

        ``penalty`` is subtracted from each word's log-odds, so that a slight bias in a whole language or topic does
        not accumulate over a long text. Calibration uses out-of-fold word scores. If a class has no examples, no
        word is discriminative and every text gets the same score: the smoothed fraction of toxic examples.
        """
        with scratch(docs.sparkSession) as stage_temp:
            examples = with_duplicate_weights(
                stage_temp(labelled_examples(docs, labels, label_col, max_examples)),
                stage_temp,
            )
            vocabulary, counts = _count_words(examples)
            totals = counts.sum(axis=1)
            fold_models = [
                WordScores(
                    vocabulary, _compute_word_scores(totals - counts[:, fold], penalty)
                )
                for fold in range(NUM_FOLDS)
            ]
            fold_models_bc = broadcast_model(docs.sparkSession, fold_models)

            def score_segments(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for fold, _, batch in _group_by_fold_and_label(batches):
                    tokens = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
                    segments = fold_models_bc.value[fold].segments(tokens)
                    score_lists = pa.ListArray.from_arrays(
                        np.searchsorted(segments.texts, range(len(batch) + 1)),
                        segments.scores,
                    )
                    yield pa.record_batch(
                        [score_lists, tokens.counts, batch["label"], batch["weight"]],
                        _SEGMENT_SCORES_SCHEMA,
                    )

            table = examples.mapInArrow(
                score_segments, from_arrow_schema(_SEGMENT_SCORES_SCHEMA)
            ).toArrow()
            fold_models_bc.destroy()
        scores, *other_columns = map(arrays.whole, table.columns)
        columns = (
            column.to_numpy()
            for column in (
                scores.value_parent_indices(),
                scores.flatten(),
                *other_columns,
            )
        )
        return cls(
            WordScores(vocabulary, _compute_word_scores(totals, penalty)),
            Calibration.fit(*columns),
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add or replace the ``score`` (toxicity probability), ``predicted`` and ``passages`` columns.

        ``predicted`` is 1 when ``score >= threshold``. ``passages`` lists every significant segment as a half-open
        UTF-8 byte range with its log-odds and p-value. Every row is kept and scored independently on its full
        ``text``, without a shuffle. Null and empty texts have no passages and get the lowest score. Empty input
        gives an empty result.
        """
        word_scores_bc = broadcast_model(docs.sparkSession, self.word_scores)
        calibration = self.calibration

        def score_batch(texts: pa.Array) -> Columns:
            tokens = TokenizedTexts.of(texts, PUNCTUATION_TABLE)
            segments = word_scores_bc.value.segments(tokens)
            scores = sigmoid(
                calibration.slope
                * calibration.evidence(segments.texts, segments.scores, tokens.counts)
                + calibration.intercept
            )
            p_values = -np.expm1(
                -np.exp(
                    -calibration.surprise(
                        segments.scores, tokens.counts[segments.texts]
                    )
                )
            )
            is_significant = p_values < _SIGNIFICANCE_LEVEL
            segments = Segments(*(column[is_significant] for column in segments))
            passages = arrays.struct_lists(
                np.searchsorted(segments.texts, range(len(texts) + 1)),
                start=tokens.starts[segments.firsts]
                - tokens.text_starts[segments.texts],
                end=tokens.ends[segments.lasts] - tokens.text_starts[segments.texts],
                log_odds=segments.scores,
                p_value=p_values[is_significant],
            )
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
                "passages": passages,
            }

        return with_struct_fields(
            docs,
            compute_text_metrics(score_batch, _PREDICTION_SCHEMA),
            _PREDICTION_SCHEMA,
        )


def _group_by_fold_and_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for group_key, row_indices in arrays.iter_group_indices(
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        ):
            for chunk in arrays.batch_slices(
                arrays.lengths_to_offsets(text_bytes[row_indices]), 4 << 20
            ):
                yield *divmod(group_key, 2), batch.take(row_indices[chunk])


def _count_words(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary hashes and the weighted document frequencies by word, fold and label.

    A word counts once per example, so repetition in a single text cannot make it toxic.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, label, batch in _group_by_fold_and_label(batches):
            tokens = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
            hashes, text_indices = distinct_per_text(tokens.hashes(), tokens.offsets)
            offsets = arrays.run_offsets(hashes)
            counts = arrays.list_sums(batch["weight"].to_numpy()[text_indices], offsets)
            group_keys = np.full(len(counts), 2 * fold + label)
            yield pa.record_batch(
                {
                    "word": hashes[offsets[:-1]].view(np.int64),
                    "cell": group_keys,
                    "count": counts,
                }
            )

    partial_counts = examples.mapInArrow(
        count_partition, "word bigint, cell bigint, count double"
    )
    sum_exprs = (
        F.sum(when(col("cell") == key, col("count")).otherwise(0.0))
        for key in range(2 * NUM_FOLDS)
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(
            array(*sum_exprs).cast("array<float>").alias("counts")
        )
    )
    if word_counts.count() > _MAX_WORDS:
        raise ValueError(
            "The examples hold too many different words to broadcast: lower max_examples."
        )
    table = word_counts.toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = arrays.argsort_hashes(hashes)
    return (
        hashes[order],
        pc.list_flatten(table["counts"]).to_numpy().reshape(-1, NUM_FOLDS, 2)[order],
    )


def _compute_word_scores(counts: np.ndarray, penalty: float) -> np.ndarray:
    """Compute scores quantized to multiples of ``2**-16``, so cumulative sums are exact regardless of batching."""
    return (np.round((shrunk_log_odds(counts) - penalty) * 2**16) / 2**16).astype(
        np.float32
    )
