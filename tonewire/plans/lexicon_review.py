"""Jobs that help lexicon maintainers review usage, coverage and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    signum,
    struct,
    transform,
    try_divide,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import count_occurrences
from tonewire.functions.scores import NEGATIVE, POLARITIES, POSITIVE
from tonewire.functions.text import words
from tonewire.operators.graphs import propagate_labels
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import SIDES
from tonewire.operators.sentiment import label_posts
from tonewire.operators.tweets import get_unanimous_labels, get_latest_tweets
from tonewire.sources.storage import checkpoint

# Sentinel token appended to every tweet so that the same aggregation also produces the total tweet counts.
_ALL_TWEETS_KEY = ""


@job
def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon entry's matches and the labels that would change without it."""
    archive = Archive(spark, data_dir)

    def build_matches(side: str, weight: int) -> Column:
        is_decisive = signum("score") != signum(col("score") - weight)
        return transform(
            count_occurrences(f"{side}_words"),
            lambda entry: entry.withField("side", lit(side)).withField(
                "is_decisive", is_decisive
            ),
        )

    matches = archive.labelled_tweets().select(
        inline(concat(build_matches("positive", 1), build_matches("negative", -1)))
    )
    usage = matches.groupBy("side", "word").agg(
        F.sum("n").alias("occurrences"),
        count("*").alias("tweet_count"),
        count_if("is_decisive").alias("decisive_tweets"),
    )
    return (
        archive.lexicon()
        .entries.distinct()
        .join(usage, ["side", "word"], "left")
        .fillna(0)
    )


@job
def lexicon_candidates(
    spark: SparkSession, data_dir: str, min_tweets: int = 5
) -> DataFrame:
    """Find sentiment words missing from the lexicon. A ``lean`` above 1 means more common in positive tweets."""
    non_neutral = Archive(spark, data_dir).labelled_tweets().filter(col("score") != 0)
    unmatched_tokens = array_except(
        "tokens", concat("positive_words", "negative_words")
    )
    tokens = non_neutral.select(
        "score", explode(array_append(unmatched_tokens, _ALL_TWEETS_KEY)).alias("token")
    )
    counts = tokens.groupBy("token").agg(
        count_if(col("score") > 0).alias("positive_tweets"),
        count_if(col("score") < 0).alias("negative_tweets"),
    )
    frequent = checkpoint(
        counts.filter(col("positive_tweets") + col("negative_tweets") >= min_tweets)
    )

    def smoothed_frequency(column: str) -> Column:
        total = frequent.filter(col("token") == _ALL_TWEETS_KEY).select(column).scalar()
        return (col(column) + 1) / (total + 2)

    likelihood_ratio = smoothed_frequency("positive_tweets") / smoothed_frequency(
        "negative_tweets"
    )
    return frequent.filter(col("token") != _ALL_TWEETS_KEY).withColumn(
        "lean", likelihood_ratio
    )


@job
def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's precision, recall and F1 per label on unanimously labelled tweets."""
    tweets = _score_labelled_tweets(Archive(spark, data_dir))
    confusion_matrix = tweets.groupBy(
        col("label").alias("truth"), col("polarity").alias("guess")
    ).count()

    def count_tweets_where(condition: Column, name: str) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0)).alias(name)

    def build_label_counts(label: str) -> Column:
        is_labelled = col("truth") == label
        is_predicted = col("guess") == label
        return struct(
            lit(label).alias("label"),
            count_tweets_where(is_labelled, "labelled"),
            count_tweets_where(is_predicted, "predicted"),
            count_tweets_where(is_labelled & is_predicted, "correct"),
        )

    label_counts = confusion_matrix.agg(
        array(*map(build_label_counts, POLARITIES)).alias("outcomes")
    ).select(inline("outcomes"))
    return label_counts.withColumns(
        {
            "precision_rate": try_divide("correct", "predicted"),
            "recall_rate": try_divide("correct", "labelled"),
            "f1": try_divide(2 * col("correct"), col("predicted") + col("labelled")),
        }
    )


@job
def lexicon_entry_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misclassified entries by comparing each word's polarity with the human labels of tweets containing it.

    Only Positive and Negative labels count. ``agreement`` is Laplace-smoothed, so rare words stay near 0.5.
    """
    tweets = _score_labelled_tweets(Archive(spark, data_dir)).filter(
        col("label").isin(POSITIVE, NEGATIVE)
    )
    words_by_side = tweets.select(
        "label", *(array_distinct(f"{side}_words").alias(side) for side in SIDES)
    )
    matches = words_by_side.unpivot("label", list(SIDES), "side", "words").withColumn(
        "word", explode("words")
    )
    agrees_with_label = lower("label") == col("side")
    return matches.groupBy("side", "word").agg(
        count_if(agrees_with_label).alias("agreeing"),
        count_if(~agrees_with_label).alias("opposing"),
        ((count_if(agrees_with_label) + 1) / (count("*") + 2)).alias("agreement"),
    )


@job
def lexicon_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate word positivity (0 to 1) by label propagation over the tweet-word graph, seeded from the lexicon."""
    archive = Archive(spark, data_dir)
    tweets = get_latest_tweets(archive.tweets(), "text")
    tweet_words = tweets.select(
        "tweet_id", explode(array_distinct(words("text"))).alias("word")
    )
    unambiguous_words = (
        archive.lexicon().table().filter(col("is_positive") != col("is_negative"))
    )
    seeds = unambiguous_words.select("word", col("is_positive").cast("double"))
    scores = propagate_labels(
        tweet_words.toDF("group", "node"), seeds.toDF("node", "value"), 0.5, iterations
    )
    return scores.select("node", "is_seed", "groups", "value").toDF(
        "word", "is_seed", "tweet_count", "positivity"
    )


def _score_labelled_tweets(archive: Archive) -> DataFrame:
    """Score the latest version of each tweet that has at least one token and a unanimous ``label``."""
    labels = checkpoint(get_unanimous_labels(archive.table("tweet_labels")))
    labelled = lookup(
        archive.tweets().select("tweet_id", "row_no", "text"), labels, "tweet_id"
    )
    return label_posts(get_latest_tweets(labelled, "label", "text"), archive.lexicon())
