"""Sentiment models trained on human labels. A tweet is labelled if all of its raters agree."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import NEGATIVE, POSITIVE, polarity
from tonewire.functions.text import words
from tonewire.models.linear import LinearModel, fit_logistic, fit_naive_bayes
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.sentiment import score_posts, score_with_negation
from tonewire.operators.tweets import (
    get_unanimous_labels,
    get_latest_tweets,
    is_held_out,
)
from tonewire.sources.storage import checkpoint, resolve_output_dir, write_table

log = logging.getLogger(__name__)

# Each lexicon score feature is repeated this many times per tweet. This reduces the regularization on its
# weight, so the model follows the lexicon when examples are scarce and learns to deviate as they grow.
_VERDICT_REPEATS = 4


@job
def naive_bayes_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes on bag-of-words features, save it as ``naive_bayes``, and label every tweet with it."""
    tweets = _tweets_with_labels(Archive(spark, data_dir)).withColumns(
        {
            "features": words("text"),
            "in_training": col("label").isNotNull() & ~is_held_out(),
        }
    )
    base_dir = resolve_output_dir(spark, output_dir)
    fit_naive_bayes(
        checkpoint(tweets.filter("in_training").select("label", "features"))
    ).save(base_dir, "naive_bayes")
    return LinearModel.load(spark, base_dir, "naive_bayes").predict(
        tweets, ["tweet_id", "in_training"]
    )


def with_classifier_features(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the classifier's input ``features`` and the baseline ``lexicon_polarity``.

    The features are a post's distinct words and two lexicon scores clipped to [-2, 2]: one using the default
    rules, and one using case folding and negation handling.
    """

    def encode_score(name: str, score_col: str) -> Column:
        clipped = least(greatest(col(score_col), lit(-2)), lit(2))
        return array_repeat(concat(lit(f"{name}="), clipped), _VERDICT_REPEATS)

    baseline = score_posts(posts, lexicon).select(
        *posts.columns, col("score").alias("plain_score")
    )
    scored = score_with_negation(baseline.withColumn("words", words("text")), lexicon)
    features = concat(
        array_distinct("words"),
        encode_score("plain", "plain_score"),
        encode_score("negation", "score"),
    )
    return scored.select(
        *posts.columns,
        features.alias("features"),
        polarity(col("plain_score")).alias("lexicon_polarity"),
    )


@job
def trained_sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on words and lexicon matches, save it as ``classifier``, and label every tweet.

    Model and lexicon accuracy on the held-out tweets are logged and written to ``classifier_accuracy``.
    """
    archive = Archive(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    subset = (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    featurized = with_classifier_features(
        _tweets_with_labels(archive), archive.lexicon()
    )
    tweets = checkpoint(featurized.withColumn("subset", subset).drop("text"))
    examples = checkpoint(
        tweets.filter(col("subset") == "train").selectExpr(
            "tweet_id AS id", "label", "features"
        )
    )
    penalty = 5 / max(examples.count(), 1)
    fit_logistic(examples, penalty, tolerance=2e-3).save(base_dir, "classifier")

    model = LinearModel.load(spark, base_dir, "classifier")
    predictions = checkpoint(
        model.predict(tweets, ["tweet_id", "subset", "label", "lexicon_polarity"])
    )
    accuracy = predictions.filter(col("subset") == "test").agg(
        count("*").alias("test_tweets"),
        avg((col("predicted") == col("label")).cast("int")).alias("model_accuracy"),
        avg((col("lexicon_polarity") == col("label")).cast("int")).alias(
            "lexicon_accuracy"
        ),
    )
    log.info(
        "Held-out results: %s",
        write_table(accuracy, base_dir, "classifier_accuracy").first().asDict(),
    )
    return predictions.select("tweet_id", "subset", "predicted")


@job
def learned_word_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_tweets: int = 5,
    penalty: float = 0.0005,
    precision: float = 0.015,
) -> DataFrame:
    """Learn a weighted lexicon: each word's effect on the log-odds that a tweet is Positive rather than Negative.

    The ``word_weights`` table also stores the intercept, in the row with a null word. Weights are null unless
    both labels occur. Every word that appears in at least ``min_tweets`` tweets is fitted to within ``precision``.
    """
    labelled = _tweets_with_labels(Archive(spark, data_dir)).filter(
        col("label").isin(POSITIVE, NEGATIVE)
    )
    distinct_words = explode_outer(array_distinct(words("text"))).alias("feature")
    tweet_words = checkpoint(
        labelled.select(col("tweet_id").alias("id"), "label", distinct_words)
    )
    vocabulary = checkpoint(
        tweet_words.dropna()
        .groupBy("feature")
        .count()
        .filter(col("count") >= min_tweets)
    )
    features = collect_list(when(col("count").isNotNull(), col("feature"))).alias(
        "features"
    )
    examples = checkpoint(
        lookup(tweet_words, vocabulary, "feature", "left")
        .groupBy("id", "label")
        .agg(features)
    )
    model = fit_logistic(examples, penalty, tolerance=2 * penalty * precision)
    has_both_labels = len(model.intercepts) == 2

    weights = vocabulary.join(model.weights, "feature", "left").select(
        "feature", "count", get("weights", 1)
    )
    intercept = lit(model.intercepts[POSITIVE] if has_both_labels else None)
    result = weights.union(examples.select(lit(None), count("*"), intercept)).toDF(
        "word", "tweet_count", "weight"
    )
    return write_table(
        result, resolve_output_dir(spark, output_dir), "word_weights"
    ).filter(col("word").isNotNull())


def _tweets_with_labels(archive: Archive) -> DataFrame:
    """Return ``(tweet_id, text, label)`` for every tweet, with a null label for unlabelled tweets."""
    tweets = get_latest_tweets(archive.tweets(), "text").drop("row_no")
    return tweets.join(
        get_unanimous_labels(archive.table("tweet_labels")), "tweet_id", "left"
    )
