"""News topic model: latent Dirichlet allocation (LDA), fitted by expectation-maximisation over a word table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import literal_array
from tonewire.functions.kernels import SparseRows
from tonewire.operators.corpus import Corpus
from tonewire.operators.joins import lookup
from tonewire.operators.matrix import SendFn, WordMatrix
from tonewire.operators.ordering import top_per_group
from tonewire.sources.storage import resolve_output_dir, settle, write_table

# Dirichlet priors (pseudo-counts) for the document-topic and topic-word distributions.
_TOPIC_PRIOR, _WORD_PRIOR = 0.1, 0.01

# Number of updates to an article's topic mixture per EM iteration.
_MIXTURE_STEPS = 12


@job
def news_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = 12,
    sweeps: int = 12,
) -> DataFrame:
    """Fit a topic model to the news and return each distinct article's topic shares, which sum to 1.

    Each row describes its topic in ``leading_words``. The rows are written to ``article_topics``, and the top
    words with their probabilities to ``topic_words``. Each of the ``sweeps`` EM iterations uses every word of every
    article; common words are down-weighted rather than dropped. An article without words gets uniform shares.
    """
    corpus = Archive(spark, data_dir).news_corpus()
    base_dir = resolve_output_dir(spark, output_dir)
    with WordMatrix(settle(_weight_words_by_idf(corpus)), "url") as matrix:
        words, articles = _fit_topic_model(matrix, topics, sweeps)

    top_words = (
        write_table(_get_top_topic_words(words, topics), base_dir, "topic_words")
        .orderBy("place")
        .collect()
    )
    topic_labels = (
        " ".join(row.word for row in top_words if row.topic == topic)
        for topic in range(topics)
    )
    mixture = coalesce("vector", array_repeat(lit(1 / topics), topics))
    all_articles = corpus.keys().join(articles.select("url", "vector"), "url", "left")
    shares = all_articles.select("url", posexplode(mixture).alias("topic", "share"))
    article_topics = shares.withColumn(
        "leading_words", literal_array(topic_labels, "string")[col("topic")]
    )
    return write_table(article_topics, base_dir, "article_topics")


def _weight_words_by_idf(corpus: Corpus) -> DataFrame:
    """Weight each article's word counts by a smoothed IDF, which is small but nonzero for words in every article."""
    smoothed_idf = log((corpus.size + 1) / col("document_frequency"))
    entries = sort_array(
        collect_list(struct("word", (col("n") * smoothed_idf).alias("weight")))
    )
    articles = (
        lookup(corpus.counts(), corpus.vocabulary, "word")
        .groupBy("url")
        .agg(entries.alias("cells"))
    )
    return articles.select(
        "url", col("cells.word").alias("words"), col("cells.weight").alias("weights")
    )


def _fit_topic_model(
    matrix: WordMatrix, n_topics: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and return each word's per-topic probabilities and each article's topic mixture, both as ``vector``."""

    def infer_mixtures(batch: SparseRows, word_probs: np.ndarray) -> np.ndarray:
        """Infer topic mixtures one block of articles at a time, so their word probabilities are fetched only once."""
        mixtures = np.full((batch.height, n_topics), 1 / n_topics)
        for rows, columns, weights in batch.panels():
            shares = mixtures[rows]
            block_probs = word_probs.take(columns, axis=0)
            for _ in range(_MIXTURE_STEPS):
                ratios = weights / (block_probs @ shares[:, :, None])[:, :, 0]
                shares = shares * (ratios[:, None] @ block_probs)[:, 0] + _TOPIC_PRIOR
                shares /= shares.sum(axis=1, keepdims=True)
            mixtures[rows] = shares
        return mixtures

    def e_step(batch: SparseRows, word_probs: np.ndarray) -> tuple[np.ndarray, float]:
        mixtures = infer_mixtures(batch, word_probs)
        likelihoods = np.einsum(
            "ij,ij->i",
            mixtures.take(batch.rows, axis=0),
            word_probs.take(batch.columns, axis=0),
        )
        return (
            word_probs * batch.transposed_times(mixtures, batch.weights / likelihoods),
            0.0,
        )

    def m_step(_state: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return counts + _WORD_PRIOR, (counts + _WORD_PRIOR).sum(axis=0)

    def make_normalizer(totals: np.ndarray) -> SendFn:
        return lambda counts: counts / totals

    model = matrix.random_model(n_topics)
    get_word_probs = np.exp
    for _ in range(iterations if matrix.width else 0):
        model, _, totals = matrix.sweep(model, get_word_probs, e_step, m_step)
        get_word_probs = make_normalizer(totals)
    articles = matrix.describe_rows(model, get_word_probs, infer_mixtures, "url")
    return matrix.word_vectors(model, get_word_probs), articles


def _get_top_topic_words(words: DataFrame, n_topics: int, top_n: int = 10) -> DataFrame:
    """Return each topic's most distinctive words, ranked by term score (Blei and Lafferty, 2009)."""
    mean_log = (
        aggregate("vector", lit(0.0), lambda acc, prob: acc + log(prob)) / n_topics
    )
    exploded = words.withColumn("mean_log", mean_log).select(
        "*", posexplode("vector").alias("topic", "probability")
    )
    term_score = col("probability") * (log("probability") - col("mean_log"))
    top_words = top_per_group(exploded, ["topic"], [term_score.desc(), "word"], top_n)
    return top_words.select("topic", "place", "word", "probability")
