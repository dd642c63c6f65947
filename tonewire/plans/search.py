"""Ranked news search, where each watchlist topic is a query made up of all the words in its terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import round_score
from tonewire.operators.corpus import Corpus
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import top_per_group
from tonewire.sources.storage import checkpoint


def search(
    corpus: Corpus, queries: DataFrame, word_score: Column, top: int
) -> DataFrame:
    """Rank documents for each topic in the ``(topic, word)`` queries by summing the scores of matched words.

    ``word_score`` may reference columns from the corpus's counts and vocabulary.
    """
    matches = lookup(
        corpus.counts(), checkpoint(queries.join(corpus.vocabulary, "word")), "word"
    )
    scores = matches.groupBy("topic", corpus.key).agg(
        count("*").alias("matched_words"), F.sum(word_score).alias("score")
    )
    ranked = top_per_group(
        scores, ["topic"], [round_score("score").desc(), corpus.key], top
    )
    return ranked.select("topic", "place", corpus.key, "matched_words", "score")


@job
def ranked_search(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most relevant distinct articles for each watchlist topic, ranked by summed TF-IDF."""
    archive = Archive(spark, data_dir)
    return search(
        archive.news_corpus(),
        archive.topic_words(),
        col("n") / col("length") * col("idf"),
        top,
    )


@job
def bm25_search(
    spark: SparkSession, data_dir: str, top: int = 20, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the most relevant distinct articles for each watchlist topic, ranked by BM25.

    Summed TF-IDF favours headline-only articles that contain one query word. BM25 (Robertson and Zaragoza, 2009)
    applies term frequency saturation, controlled by ``k1``, and partial length normalization, controlled by ``b``.
    """
    archive = Archive(spark, data_dir)
    corpus = archive.news_corpus()
    idf = log((corpus.size + 1) / (col("document_frequency") + 0.5))
    length_norm = k1 * (1 - b + b * col("length") / corpus.mean_length)
    return search(
        corpus,
        archive.topic_words(),
        idf * col("n") * (k1 + 1) / (col("n") + length_norm),
        top,
    )
