"""Numerical routines for a hashed maximum-entropy language model, run on sparse NumPy batches inside tasks.

Tokens are predicted with a hierarchical softmax: one step for the class, one for the subclass, and so on down to the
word. A class is a range of frequency ranks, split into children with roughly equal token counts, so frequent words
have short paths and the tree grows with the vocabulary. Each step sums one row of a fixed-size weight table per
history feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise, starmap
from operator import iadd
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonewire.llm import arrays
from tonewire.llm.words import TokenizedTexts

# The number of children per class.
BRANCHING_FACTOR = 16

# The token lags used by each feature: a bigram, a trigram and a skip-gram.
FEATURES = ((1,), (1, 2), (2,))

_START, _END = 1, 2
_MAX_LOGIT = 25.0
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_ROW = np.dtype((np.void, 4 * BRANCHING_FACTOR))

# Batches are small enough that the weight rows they read are still in the CPU cache on write-back. Tree paths are
# looked up for a larger chunk at once, before those rows evict them from the cache.
_BATCH_TOKENS, _STRETCH_TOKENS = 512, 16384

# A row's learning rate decays with its usage count, to which this pseudocount is added.
_USAGE_PRIOR = 30.0


@dataclass(frozen=True)
class Tokens:
    """The hashed words of a batch of texts, with an end token after each text."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        words = TokenizedTexts.of(texts)
        return cls(
            np.insert(words.hashes(), words.offsets[1:], _END),
            words.offsets + np.arange(len(words.offsets)),
        )

    def histories(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return one row of history hashes per feature, for all tokens or a range. Histories never span texts."""
        indices = np.arange(start, stop or len(self.keys))
        lagged_keys = {}
        positions = indices - np.repeat(
            self.offsets[:-1], np.diff(self.offsets.clip(start, start + len(indices)))
        )
        for lag in {lag for feature in FEATURES for lag in feature}:
            lagged_keys[lag] = np.where(
                positions < lag, _START, self.keys.take(indices - lag, mode="clip")
            )
        histories = np.empty((len(FEATURES), len(indices)), np.uint64)
        for feature_index, feature in enumerate(FEATURES):
            history = np.uint64(feature_index << 32)
            for lag in feature:
                history = arrays.mix64(lagged_keys[lag] + history)
            histories[feature_index] = history
        return histories


class TreePaths(NamedTuple):
    """Root-to-leaf paths, where the path of word ``i`` is ``steps[offsets[i]:offsets[i + 1]]``.

    Each step is encoded as ``class_index * BRANCHING_FACTOR + child_index``. For each class, ``names`` holds its hash
    and ``shares`` holds a row with the prior probabilities of its children.
    """

    offsets: np.ndarray
    steps: np.ndarray
    names: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """The class hierarchy of a vocabulary ranked 1, 2, ... by descending count. Rank 0 means out of vocabulary.

    Word counts are run-length encoded: ``counts`` holds the count for each run, and ``starts`` holds each run's first
    rank, followed by the end of the last run. A corpus of ``n`` tokens has fewer than ``sqrt(2 * n)`` runs.
    """

    counts: np.ndarray
    starts: np.ndarray

    def counts_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return how often the word at each rank occurs in the training data."""
        return np.append(0, self.counts)[
            np.searchsorted(self.starts, ranks, side="right")
        ]

    def paths(self, ranks: np.ndarray) -> TreePaths:
        """Return the path to each of ``ranks``, which must be distinct and ascending. Rank 0 has an empty path.

        In most classes, all words have the same count. Such classes split identically if they have the same size, so
        one serves as a template for the rest.
        """
        word_ids = np.flatnonzero(ranks)
        lows = np.ones_like(word_ids)
        highs = np.full_like(word_ids, self.starts[-1])
        levels = []
        class_hashes = []
        priors = []
        depths = np.zeros(len(ranks), np.int64)
        while len(word_ids) or not levels:
            runs = arrays.run_offsets(lows)
            classes = arrays.owners(runs)
            low = lows[runs[:-1]]
            high = highs[runs[:-1]]
            split_keys = np.where(self._has_one_count(low, high), high - low, -low)
            _, first_indices, split_keys = np.unique(
                split_keys, return_index=True, return_inverse=True
            )
            templates = np.sort(first_indices)
            class_templates = first_indices[split_keys]
            bounds, template_priors = self._cut(
                low[templates, None], high[templates, None]
            )
            shifts = (low - low[class_templates])[classes]
            branches = arrays.find_parent_indices(
                bounds[:, :-1].ravel(), ranks[word_ids] - shifts
            )
            levels.append(
                (
                    word_ids,
                    branches
                    + BRANCHING_FACTOR
                    * (
                        sum(map(len, class_hashes))
                        + classes
                        - branches // BRANCHING_FACTOR
                    ),
                )
            )
            class_hashes.append(arrays.mix64(arrays.mix64(low) + high.view(np.uint64)))
            priors.append(
                template_priors.take(
                    np.searchsorted(templates, class_templates), axis=0
                )
            )
            depths[word_ids] = len(levels)
            lows = bounds[:, :-1].ravel()[branches] + shifts
            highs = bounds[:, 1:].ravel()[branches] + shifts
            non_leaf = np.flatnonzero(highs - lows > 1)
            word_ids = word_ids[non_leaf]
            lows = lows[non_leaf]
            highs = highs[non_leaf]
        offsets = arrays.lengths_to_offsets(depths)
        steps = np.empty(offsets[-1], np.int32)
        for level, (word_ids, branches) in enumerate(levels):
            steps[offsets[word_ids] + level] = branches
        return TreePaths(
            offsets, steps, np.concatenate(class_hashes), np.concatenate(priors)
        )

    def _has_one_count(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high <= self.starts[np.searchsorted(self.starts, low, side="right")]

    def _cut(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a column vector of classes, returning their children's rank boundaries and token fractions."""
        starts = self.starts.astype(np.float64)
        child_indices = np.arange(BRANCHING_FACTOR + 1)
        cum_counts = arrays.lengths_to_offsets(
            self.counts * np.diff(self.starts)
        ).astype(np.float64)
        cum_low = np.interp(low, starts, cum_counts)
        cum_high = np.interp(high, starts, cum_counts)
        quantiles = np.rint(
            np.interp(
                cum_low + (cum_high - cum_low) * child_indices / BRANCHING_FACTOR,
                cum_counts,
                starts,
            )
        ).astype(np.int64)
        ideal_bounds = np.where(
            self._has_one_count(low, high),
            low + (high - low) * child_indices // BRANCHING_FACTOR,
            quantiles,
        )
        # Give each child at least one word, until the class runs out of words.
        bounds = np.minimum(
            np.maximum.accumulate(ideal_bounds - child_indices, axis=1) + child_indices,
            high,
        )
        return bounds, (
            np.diff(np.interp(bounds, starts, cum_counts)) / (cum_high - cum_low)
        ).astype(np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model: the word class tree, the weight table and per-row usage counts."""

    tree: WordTree
    weights: np.ndarray
    uses: np.ndarray

    def copy(self) -> MaxEnt:
        """Return a copy that can be trained without modifying this model.

        The new arrays use NumPy's built-in dtype instances. An unpickled array has only a copy of its dtype, which
        makes ``ufunc.at`` about ten times slower.
        """
        return MaxEnt(
            self.tree, _cache_aligned_copy(self.weights), self.uses.astype(np.uint32)
        )

    def log10_probabilities(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        """For each token with rank above 0, return its log10 probability within the vocabulary, given its history."""
        log_probs = []
        for offsets, batches in self._steps(tokens, ranks):
            step_probs = []
            for rows, targets, scores in batches:
                for feature_rows in rows:
                    scores *= _gather_rows(self._factors, feature_rows)
                step_probs.append(scores.take(targets) / (scores @ _ONES))
            log_probs.append(
                arrays.list_sums(
                    np.log10(np.concatenate(step_probs), dtype=np.float64), offsets
                )
            )
        return np.concatenate(log_probs)

    def learn(self, tokens: Tokens, ranks: np.ndarray, learning_rate: float) -> None:
        """Take a gradient step on each batch of tokens. Rows used often in a batch get a lower learning rate."""
        for rows, targets, scores in (
            batch for _, batches in self._steps(tokens, ranks) for batch in batches
        ):
            uses_before = self.uses.take(rows)
            np.add.at(self.uses, rows.ravel(), self.uses.dtype.type(1))
            uses_after = self.uses.take(rows)
            batch_uses = (uses_after - uses_before).astype(np.float32)
            damping = np.sqrt(
                uses_after.astype(np.float32) + _USAGE_PRIOR
            ) + batch_uses * (learning_rate / 2)

            row_weights = _gather_rows(self.weights, rows)
            logits = reduce(iadd, row_weights[2:], row_weights[0] + row_weights[1])
            if max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_LOGIT:
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            scores *= np.exp(logits, out=logits)
            totals = scores @ _ONES
            np.subtract.at(scores.ravel(), targets, totals)
            self._move(
                rows,
                row_weights,
                scores,
                -learning_rate / (damping * totals),
                np.flatnonzero(batch_uses > 1),
            )

    def _move(
        self,
        rows: np.ndarray,
        row_weights: np.ndarray,
        errors: np.ndarray,
        rates: np.ndarray,
        duplicates: np.ndarray,
    ) -> None:
        """Add ``rates`` times each step's ``errors`` to its ``rows``, whose current values are ``row_weights``.

        Most rows occur once per batch and are written back directly. Only the ``duplicates`` need a scatter-add,
        which processes two columns at a time by viewing them as one complex number.
        """
        deltas = _repeat_across_columns(rates.take(duplicates)) * errors.take(
            duplicates, axis=0, mode="wrap"
        )
        rates.put(duplicates, 0)
        for feature_rows, feature_weights, feature_rates in zip(
            rows, row_weights, rates
        ):
            updated = _repeat_across_columns(feature_rates)
            updated *= errors
            updated += feature_weights
            self.weights.view(_ROW).ravel()[feature_rows] = updated.view(_ROW).ravel()
        pair_indices = np.add.outer(
            np.arange(BRANCHING_FACTOR // 2),
            rows.take(duplicates) * (BRANCHING_FACTOR // 2),
        )
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            pair_indices.ravel(),
            deltas.view(np.complex64).T.ravel(),
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """The exponentiated weights. The result is cached, so the weights must not change afterwards."""
        factors = _cache_aligned_copy(self.weights)
        return np.exp(factors.clip(-_MAX_LOGIT, _MAX_LOGIT, out=factors), out=factors)

    def _steps(
        self, tokens: Tokens, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Iterator[tuple]]]:
        """For each chunk of tokens, yield its step offsets and its batches from ``_iter_step_batches``."""
        unique_ranks, word_ids = arrays.factorize_integers(ranks)
        paths = self.tree.paths(unique_ranks)
        depths = np.diff(paths.offsets).astype(np.int8)
        for start in range(0, len(ranks), _STRETCH_TOKENS):
            chunk = word_ids[start : start + _STRETCH_TOKENS]
            offsets = arrays.lengths_to_offsets(depths.take(chunk))
            token_indices = arrays.owners(offsets)
            steps = paths.steps.take(
                (paths.offsets.take(chunk) - offsets[:-1]).take(token_indices)
                + np.arange(len(token_indices))
            )
            features = tokens.histories(start, start + len(chunk)).take(
                token_indices, axis=1
            )
            features += paths.names.take(steps // BRANCHING_FACTOR)
            yield offsets, _iter_step_batches(
                offsets, steps, features, paths.shares, len(self.weights)
            )


def _iter_step_batches(
    offsets: np.ndarray,
    steps: np.ndarray,
    features: np.ndarray,
    priors: np.ndarray,
    hash_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch of tokens, yield the weight row indices, target and prior probabilities of each step.

    The weights rescale the priors, which are the outcomes' relative frequencies in the training data. Zero weights
    therefore give the unigram model, and an outcome that never occurs has zero probability.
    """
    for batch in starmap(slice, pairwise([*offsets[:-1:_BATCH_TOKENS], offsets[-1]])):
        classes = steps[batch] // BRANCHING_FACTOR
        targets = (np.arange(len(classes)) - classes) * BRANCHING_FACTOR + steps[batch]
        yield arrays.hash_range(features[:, batch], hash_rows), targets, _gather_rows(
            priors, classes
        )


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather rows from a table. Reading one value of each first prefetches them, so their cache misses overlap."""
    table.take(rows * BRANCHING_FACTOR, mode="wrap")
    return table.take(rows, axis=0)


def _repeat_across_columns(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a row. Multiplying by the result is faster than broadcasting over such short rows."""
    return values.repeat(BRANCHING_FACTOR).reshape(-1, BRANCHING_FACTOR)


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row fills one cache line instead of straddling two."""
    buffer = np.empty(table.nbytes + _ROW.itemsize, np.uint8)
    aligned = np.ndarray(
        table.shape, np.float32, buffer, -buffer.ctypes.data % _ROW.itemsize
    )
    aligned[:] = table
    return aligned
