"""TF-IDF over the whole vocabulary of a collection of documents."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tonewire.functions.arrays import bind, count_occurrences
from tonewire.functions.scores import round_score, idf
from tonewire.operators.joins import fits_broadcast, lookup
from tonewire.operators.ordering import top_per_group
from tonewire.sources.storage import checkpoint


class Corpus:
    """Word counts, computed once for reuse, of documents with a unique ``key`` and a ``words`` array.

    The vocabulary remains a DataFrame. It grows with the corpus, so it is only broadcast while it fits the
    broadcast limit; otherwise, common words are salted to avoid join skew.
    """

    def __init__(self, documents: DataFrame, key: str):
        self.key = key
        metrics = Observation()
        bags = documents.select(
            key, size("words").alias("length"), count_occurrences("words").alias("bag")
        )
        self._bags = checkpoint(
            bags.observe(metrics, count("*").alias("size"), avg("length").alias("mean"))
        )
        self.size = metrics.get["size"]
        self.mean_length = metrics.get["mean"]

    def keys(self) -> DataFrame:
        """Return the key of every document, including those without words."""
        return self._bags.select(self.key)

    def counts(self) -> DataFrame:
        """Return ``(key, length, word, n)``: each document's length and term frequencies."""
        return self._bags.select(self.key, "length", inline("bag"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Return ``(word, document_frequency, idf)``. Documents without words count towards the corpus size."""
        frequencies = (
            self.counts().groupBy("word").agg(count("*").alias("document_frequency"))
        )
        word_idf = idf(lit(self.size), col("document_frequency"), exact=True)
        return checkpoint(frequencies.withColumn("idf", word_idf))

    def weights(self) -> DataFrame:
        """Return ``counts`` with a TF-IDF ``weight``: the term frequency times the word's IDF."""
        return self._weighted(self.counts())

    def keywords(self, score: Column, top_n: int) -> DataFrame:
        """Return each document's ``top_n`` rows of ``weights`` by ``score``, with their rank in ``place``.

        Ties are broken alphabetically.
        """
        return top_per_group(
            self.weights(), [self.key], [round_score(score).desc(), "word"], top_n
        )

    def unit_vectors(self) -> DataFrame:
        """Return ``(key, words, weights)``: each document's L2-normalized TF-IDF vector, by descending weight.

        Zero-weight words are dropped, as are documents with no remaining words.
        """
        return _unit_vectors(self.weights(), self.key)

    def unit_vectors_of(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return unit vectors for other texts with a ``words`` array, using this corpus's IDF.

        Out-of-vocabulary words are ignored.
        """
        return _unit_vectors(
            self._weighted(texts.select(*keys, inline(count_occurrences("words")))),
            *keys,
        )

    def _weighted(self, counts: DataFrame) -> DataFrame:
        with_idf = lookup(
            counts, self.vocabulary.select("word", "idf"), "word", small=self._is_small
        )
        return with_idf.withColumn("weight", col("n") * col("idf")).drop("idf")

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.vocabulary)


def explode_vector() -> Column:
    """Explode a unit vector into one row per ``(word, weight)``."""
    return inline(arrays_zip("words", "weights")).alias("word", "weight")


def _unit_vectors(weighted: DataFrame, *keys: str) -> DataFrame:
    entries = sort_array(collect_list(struct("weight", "word")), asc=False)
    vectors = (
        weighted.filter(col("weight") > 0).groupBy(*keys).agg(entries.alias("cells"))
    )
    # Sum in a fixed order so that identical documents get bitwise-identical vectors.
    l2_norm = sqrt(
        aggregate("cells.weight", lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    normalized = bind(
        l2_norm, lambda norm: transform("cells.weight", lambda weight: weight / norm)
    )
    return vectors.select(
        *keys, col("cells.word").alias("words"), normalized.alias("weights")
    )
