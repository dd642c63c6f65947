"""A quality classifier using regularised quadratic discriminant analysis (QDA) on per-document statistics.

Each class is a Gaussian with its own covariance, so high-quality text can form a tight cluster within the broader
distribution of low-quality text. Covariances are shrunk as in Friedman's regularised discriminant analysis.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonewire.llm import arrays
from tonewire.llm.examples import NUM_FOLDS, labelled_examples, sigmoid
from tonewire.llm.tasks import Columns, compute_text_metrics, with_struct_fields
from tonewire.llm.words import TokenizedTexts, distinct_per_text, hash_shingles

# Byte classes: letters other than ASCII capitals, capitals, digits, sentence terminators, other punctuation,
# newlines and other whitespace. Any other byte is a symbol.
_BYTE_CLASS_PATTERNS = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.!?]",
    rb"""[,;:'"()-]""",
    rb"\n",
    rb"\s",
)
_LETTER, _CAPITAL, _DIGIT, _STOP, _MARK, _BREAK, _SPACE, _SYMBOL = range(
    len(_BYTE_CLASS_PATTERNS) + 1
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, pattern in enumerate(_BYTE_CLASS_PATTERNS)
            if re.match(pattern, bytes([byte]))
        ),
        _SYMBOL,
    )
    for byte in range(256)
)

# Cross-validation grids for shrinkage towards the pooled covariance and towards a diagonal covariance.
_POOLED_SHRINKAGE_GRID = (0.5, 0.2, 0.05, 0.0)
_DIAGONAL_SHRINKAGE_GRID = (0.3, 0.1, 0.01, 0.001)

# The length feature saturates beyond this word count, since extra length carries no further quality signal.
_SUFFICIENT_WORD_COUNT = 100

_PREDICTION_SCHEMA = "score double, predicted int"


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per full text, transformed to be roughly Gaussian and not to grow with length.

    Ratios use the variance-stabilising arcsine square root transform, and sizes are log-transformed.
    """
    data, offsets = arrays.unpack(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    bin_indices = arrays.owners(offsets) * (_SYMBOL + 1) + byte_classes
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * (_SYMBOL + 1)
    ).reshape(len(texts), -1)

    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    lengths = words.lengths
    word_counts = words.counts
    last_byte_classes = np.frombuffer(_BYTE_CLASS_TABLE, np.uint8)[
        words.data[words.ends - 1]
    ]
    is_repeat = (hashes == np.roll(hashes, 1)) & (arrays.ranges(0, word_counts) > 0)
    trigrams, trigram_offsets = hash_shingles(hashes, words.offsets, 3)
    distinct_trigrams = np.bincount(
        distinct_per_text(trigrams, trigram_offsets)[1], minlength=len(texts)
    )

    byte_ratios = (
        class_counts[:, [_CAPITAL, _DIGIT, _STOP, _MARK, _BREAK, _SYMBOL]]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    flag_counts = [
        arrays.list_sums(flag, words.offsets)
        for flag in (lengths <= 3, last_byte_classes == _STOP, is_repeat)
    ]
    word_ratios = (
        np.column_stack([*flag_counts, np.diff(trigram_offsets) - distinct_trigrams])
        / np.maximum(word_counts, 1)[:, None]
    )
    mean_word_length = arrays.list_sums(lengths, words.offsets) / np.maximum(
        word_counts, 1
    )
    ratio_features = np.arcsin(np.sqrt(np.hstack([byte_ratios, word_ratios])))
    return np.column_stack(
        [
            ratio_features,
            np.log1p(mean_word_length),
            np.log((word_counts + 1) / (word_counts + _SUFFICIENT_WORD_COUNT)),
        ]
    )


@dataclass(frozen=True)
class GaussianDiscriminant:
    """QDA parameters for classes 0 and 1: the mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, diagonal: float
    ) -> GaussianDiscriminant:
        """Fit both Gaussians and precompute their covariance factorisations for scoring."""
        class_counts = np.bincount(labels, minlength=2)
        num_features = features.shape[1]
        log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
        if class_counts.min() == 0:
            return cls(
                np.zeros((2, num_features)),
                np.zeros((2, num_features, num_features)),
                log_priors,
            )
        means = np.stack([features[labels == label].mean(axis=0) for label in (0, 1)])
        centred = [features[labels == label] - means[label] for label in (0, 1)]
        class_covs = np.stack([rows.T @ rows / len(rows) for rows in centred])
        shrunk_covs = (1 - pooling) * class_covs + pooling * np.average(
            class_covs, axis=0, weights=class_counts
        )
        factors = np.linalg.cholesky(
            (1 - diagonal) * shrunk_covs
            + diagonal * np.diag(features.var(axis=0) + 1e-4)
        )
        half_log_dets = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), log_priors - half_log_dets)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, computed from the squared Mahalanobis distances to both classes."""
        whitened = np.einsum(
            "cnj,cij->cni", features - self.means[:, None], self.whiteners
        )
        log_densities = self.log_weights[:, None] - np.square(whitened).sum(axis=2) / 2
        return sigmoid(log_densities[1] - log_densities[0])


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies document quality with a Gaussian discriminant over ``document_statistics`` features."""

    discriminant: GaussianDiscriminant

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 50_000,
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` rows from ``labelled_examples``, collecting features rather than text.

        Shrinkage is chosen by grid search to minimise cross-validated squared error. If either class has no examples,
        every text gets the same score: the smoothed prior of class 1.
        """

        def extract_features(texts: pa.Array) -> Columns:
            return {
                "statistics": arrays.pack(
                    document_statistics(texts), np.arange(len(texts) + 1)
                )
            }

        examples = labelled_examples(docs, labels, label_col, max_examples)
        features_df = examples.select(
            "label",
            "fold",
            compute_text_metrics(extract_features, "statistics binary")["statistics"],
        )
        table = (
            features_df.toDF("label", "fold", "statistics")
            .toArrow()
            .sort_by("statistics")
        )
        num_features = document_statistics(pa.array([""])).shape[1]
        features = arrays.unpack(table["statistics"], np.float64)[0].reshape(
            -1, num_features
        )
        targets = table["label"].to_numpy()
        folds = table["fold"].to_numpy()

        def compute_cv_error(shrinkage: tuple[float, float]) -> float:
            scores = np.empty(len(targets))
            for is_holdout in (folds == fold for fold in range(NUM_FOLDS)):
                model = GaussianDiscriminant.fit(
                    features[~is_holdout], targets[~is_holdout], *shrinkage
                )
                scores[is_holdout] = model.probabilities(features[is_holdout])
            return np.square(scores - targets).sum()

        return cls(
            GaussianDiscriminant.fit(
                features,
                targets,
                *min(
                    product(_POOLED_SHRINKAGE_GRID, _DIAGONAL_SHRINKAGE_GRID),
                    key=compute_cv_error,
                ),
            )
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add or replace ``score`` (the probability of class 1) and ``predicted`` (1 if ``score >= threshold``).

        Every row is kept and scored without a shuffle, using only its full ``text``. Null text is scored as empty
        text, and empty input returns no rows.
        """
        discriminant = self.discriminant

        def score_batch(texts: pa.Array) -> Columns:
            scores = discriminant.probabilities(document_statistics(texts))
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return with_struct_fields(
            docs,
            compute_text_metrics(score_batch, _PREDICTION_SCHEMA),
            _PREDICTION_SCHEMA,
        )
