"""Jobs that aggregate tweet sentiment by time, account, hashtag and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    grouping,
    inline,
    lit,
    lower,
    max_by,
    nullif,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import POLARITY_COLUMNS, round_score, polarity_counts
from tonewire.functions.text import hashtags
from tonewire.functions.time import HOUR, period_number, utc_day, utc_hour
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import count_changes, top_per_group, trailing_sums
from tonewire.operators.sentiment import score_posts
from tonewire.operators.tweets import get_latest_tweets
from tonewire.sources.storage import checkpoint


@job
def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily polarity counts, net sentiment and 7-day rolling net sentiment (including the current day)."""
    daily_df = (
        _get_dated_tweets(Archive(spark, data_dir))
        .groupBy("tweet_day")
        .agg(*polarity_counts())
    )
    net_count = col("positive") - col("negative")
    total_count = col("positive") + col("negative") + col("neutral")
    rolling_df = trailing_sums(
        daily_df,
        unix_date("tweet_day"),
        6,
        0,
        week_balance=net_count,
        week_size=total_count,
    )
    return rolling_df.select(
        "tweet_day",
        *POLARITY_COLUMNS,
        (net_count / total_count).alias("net"),
        (col("week_balance") / col("week_size")).alias("net_7d"),
    )


@job
def sentiment_shift_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the day-over-day change in mean score to the words that are on exactly one sentiment list.

    A word's ``contribution`` is its sign times the change in the share of tweets containing it, so a day's
    contributions sum to its total change. A day is included only if both it and the previous day have labelled tweets.
    """

    def with_sign(words: Column, sign: int) -> Column:
        return transform(
            words, lambda word: struct(word.alias("word"), lit(sign).alias("word_sign"))
        )

    # Add an empty sentinel word with sign 0 to every tweet to get the tweet totals in the same pass.
    signed_words = concat(
        with_sign(array_except("positive_words", "negative_words"), 1),
        with_sign(array_except("negative_words", "positive_words"), -1),
        with_sign(array(lit("")), 0),
    )
    words_df = _get_dated_tweets(Archive(spark, data_dir)).select(
        "tweet_day", inline(signed_words)
    )
    daily_df = (
        words_df.groupBy(*words_df.columns)
        .count()
        .withColumn("days_on", explode(lit([0, 1])))
    )
    current_count, previous_count = (
        F.sum(when(col("days_on") == lag, col("count")).otherwise(0)) for lag in (0, 1)
    )
    by_day = daily_df.groupBy(
        date_add("tweet_day", "days_on").alias("tweet_day"), "word", "word_sign"
    )
    counts_df = checkpoint(
        by_day.agg(
            current_count.alias("tweet_count"), previous_count.alias("previous_count")
        )
    )

    sentinel_df = counts_df.filter(
        "word_sign = 0 AND tweet_count > 0 AND previous_count > 0"
    )
    totals_df = sentinel_df.selectExpr(
        "tweet_day", "tweet_count AS size", "previous_count AS previous_size"
    )
    contribution = expr(
        "word_sign * (tweet_count / size - previous_count / previous_size)"
    ).alias("contribution")
    return lookup(counts_df.filter("word_sign != 0"), totals_df, "tweet_day").select(
        *counts_df.columns, contribution
    )


@job
def negative_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 168,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag hours whose negative share is at least ``deviations`` standard deviations above the trailing baseline."""
    hourly_df = (
        _get_dated_tweets(Archive(spark, data_dir))
        .groupBy(utc_hour("created_at").alias("hour_start"))
        .agg(
            count("*").alias("tweet_count"),
            count_if(col("score") < 0).alias("negative"),
        )
    )
    total = col("tweet_count")
    negative = col("negative")
    baseline = col("baseline")
    trailing_df = trailing_sums(
        hourly_df,
        period_number("hour_start", HOUR),
        baseline_hours,
        1,
        past_size=total,
        past_negative=negative,
    )
    z_score = try_divide(
        negative - total * baseline, sqrt(total * baseline * (1 - baseline))
    )
    is_spike = coalesce(round_score(z_score) >= deviations, lit(False))
    baseline_df = trailing_df.withColumn(
        "baseline", col("past_negative") / col("past_size")
    )
    return baseline_df.select(
        *hourly_df.columns, "baseline", is_spike.alias("is_spike")
    )


@job
def trending_words(
    spark: SparkSession, data_dir: str, top: int = 20, min_tweets: int = 3
) -> DataFrame:
    """Return each day's top words by growth over the previous seven days, with the mean score of their tweets."""
    tokens_df = _get_dated_tweets(Archive(spark, data_dir)).withColumn(
        "token", explode(array_distinct("tokens"))
    )
    daily_df = tokens_df.groupBy("tweet_day", "token").agg(
        count("*").alias("tweet_count"), avg("score").alias("mean_score")
    )
    prior_week = (
        Window.partitionBy("token").orderBy(unix_date("tweet_day")).rangeBetween(-7, -1)
    )
    counts_df = daily_df.withColumn(
        "earlier_count", coalesce(F.sum("tweet_count").over(prior_week), lit(0))
    )
    growth_ratio = col("tweet_count") / (col("earlier_count") + 1)
    frequent_df = counts_df.filter(col("tweet_count") >= min_tweets)
    ranked_df = top_per_group(
        frequent_df, ["tweet_day"], [growth_ratio.desc(), "token"], top
    )
    return ranked_df.select(
        "tweet_day", "place", "token", "tweet_count", "earlier_count", "mean_score"
    )


@job
def strongest_tweets(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's most positive and most negative tweets, excluding retweets."""
    archive = Archive(spark, data_dir)
    # Retweets must still supersede earlier records during deduplication; null their text to avoid shuffling it.
    original_text = when(col("retweeted_id").isNull(), col("text")).alias("text")
    tweets_df = get_latest_tweets(
        archive.tweets(),
        utc_day("created_at").alias("tweet_day"),
        "retweet_count",
        original_text,
    )
    scored_df = score_posts(
        tweets_df.dropna(subset=["tweet_day", "text"]), archive.lexicon()
    )
    order_by = [F.abs("score").desc(), desc_nulls_last("retweet_count"), "tweet_id"]
    ranked_df = top_per_group(
        scored_df.filter(col("score") != 0), ["tweet_day", "polarity"], order_by, top
    )
    return ranked_df.select(
        "tweet_day", "polarity", "place", "tweet_id", "score", "text"
    )


@job
def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's polarity counts and number of transitions between positive and negative tweets."""
    authored_df = (
        Archive(spark, data_dir).labelled_tweets().filter(col("user_id").isNotNull())
    )
    tweets_df = checkpoint(
        authored_df.select(
            "user_id", "author.screen_name", "created_at", "row_no", "score"
        )
    )
    profiles_df = tweets_df.groupBy("user_id").agg(
        max_by("screen_name", "row_no").alias("screen_name"),
        *polarity_counts(),
        avg("score").alias("mean_score"),
    )
    polarity_df = tweets_df.filter(col("score") != 0).select(
        "user_id", "created_at", "row_no", (col("score") > 0).alias("is_positive")
    )
    changes_df = count_changes(
        polarity_df, "user_id", ["created_at", "row_no"], "is_positive"
    )
    return profiles_df.join(
        changes_df.withColumnRenamed("changes", "swings"), "user_id", "left"
    ).fillna(0, ["swings"])


@job
def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polarity counts, mean score and distinct author count per hashtag."""
    tagged_df = (
        Archive(spark, data_dir).labelled_tweets().filter(col("text").contains("#"))
    )
    return (
        tagged_df.withColumn("hashtag", explode(hashtags("text")))
        .groupBy("hashtag")
        .agg(
            *polarity_counts(),
            avg("score").alias("mean_score"),
            count_distinct("user_id").alias("authors"),
        )
    )


@job
def location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up polarity counts by language and profile location, with per-language subtotals and a grand total."""
    location = nullif(lower(trim("author.location")), lit("")).alias("place")
    counts_df = (
        Archive(spark, data_dir)
        .labelled_tweets()
        .groupBy("lang", location)
        .agg(*polarity_counts())
    )
    grain = (
        when(grouping("lang") == 1, "all")
        .when(grouping("place") == 1, "lang")
        .otherwise("place")
    )
    sum_exprs = (F.sum(column).alias(column) for column in POLARITY_COLUMNS)
    return (
        counts_df.rollup("lang", "place")
        .agg(grain.alias("grain"), *sum_exprs)
        .select("grain", *counts_df.columns)
    )


def _get_dated_tweets(archive: Archive) -> DataFrame:
    """Return the labelled tweet records with a non-null ``created_at``, adding ``tweet_day``."""
    tweets_df = archive.labelled_tweets().filter(col("created_at").isNotNull())
    return tweets_df.withColumn("tweet_day", utc_day("created_at"))
