"""Prepare labelled examples for classifier training."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from tonewire.llm.tasks import Columns, compute_text_metrics, iter_text_batches
from tonewire.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_shingles
from tonewire.operators.joins import lookup
from tonewire.sources.storage import stage

NUM_FOLDS = 5


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label, fold)`` for at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Documents are sampled by a hash of ``doc_id``. Other labels and null ids are ignored. Conflicting labels are
    resolved by majority vote, with ties going to 1, and duplicate ids keep the lexicographically greatest text.
    Identical texts are assigned to the same fold to prevent leakage in cross-validation.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = stage(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = lookup(
        docs.select("doc_id", col("text").cast("string")), sampled_labels, "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return examples.select(
        "doc_id", "text", "label", pmod(F.hash("text"), lit(NUM_FOLDS)).alias("fold")
    )


def with_duplicate_weights(
    examples: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``weight``, the inverse size of each near-duplicate group, and assign each group to a single fold.

    Without weighting, duplicates of a text would make its rare words look predictive of its label. Examples are
    bucketed by label and the MinHash of their five-word shingles. Each is compared with the lowest ``doc_id`` in its
    bucket and grouped with it if their Jaccard similarity is at least 0.75. ``examples`` should be materialized.
    """

    def compute_min_hashes(texts: pa.Array) -> Columns:
        hashes, offsets = _shingles(texts)
        min_hashes = np.minimum.reduceat(np.append(hashes, ~np.uint64(0)), offsets[:-1])
        return {
            "shingle": pa.array(min_hashes.view(np.int64), mask=np.diff(offsets) == 0)
        }

    @arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(_shingle_sets(texts), _shingle_sets(other_texts))
        return pa.array(
            [4 * len(left & right) >= 3 * len(left | right) for left, right in pairs],
            pa.bool_(),
        )

    bucket_key = (
        compute_text_metrics(compute_min_hashes, "shingle bigint")
        .withField("label", col("label"))
        .alias("family")
    )
    bucketed = materialize(examples.select("doc_id", bucket_key)).filter(
        col("family.shingle").isNotNull()
    )
    canonical_ids = bucketed.groupBy("family").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    candidates = materialize(
        lookup(
            bucketed, materialize(canonical_ids.filter("size > 1")), "family"
        ).select("doc_id", "leader")
    )
    texts = materialize(
        lookup(
            examples.select("doc_id", col("text").cast("binary"), "fold"),
            candidates,
            "doc_id",
        )
    )
    canonical_texts = texts.filter("doc_id = leader").select(
        "leader", col("text").alias("first"), "fold"
    )
    candidate_pairs = lookup(texts.drop("fold"), canonical_texts, "leader", small=False)
    duplicates = materialize(
        candidate_pairs.filter(is_near_duplicate("text", "first")).select(
            "doc_id", "leader", col("fold").alias("shared")
        )
    )
    weights = materialize(
        lookup(
            duplicates,
            duplicates.groupBy("leader").agg((1 / count("*")).alias("weight")),
            "leader",
        )
    )
    joined = lookup(examples, weights, "doc_id", "left").withColumn(
        "fold", coalesce("shared", "fold")
    )
    return joined.select(
        *examples.columns, coalesce("weight", lit(1.0)).alias("weight")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts, PUNCTUATION_TABLE)
    return hash_shingles(words.hashes(), words.offsets, 5)


def _shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
    for hashes, offsets in map(_shingles, iter_text_batches(texts)):
        yield from (
            set(text_hashes.tolist()) for text_hashes in np.split(hashes, offsets[1:-1])
        )
