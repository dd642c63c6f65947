"""Jobs that analyze term mentions and sentiment across tweets and news."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.arrays import slice_array
from tonewire.functions.scores import POLARITY_COLUMNS, round_score, polarity_counts
from tonewire.functions.text import normalize_text
from tonewire.functions.time import HOUR, period_number, utc_day
from tonewire.operators.articles import (
    TEXT_FIELDS,
    article_words,
    get_latest_articles,
    with_clean_text,
)
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import SIDES
from tonewire.operators.ordering import running_totals
from tonewire.operators.relevance import ALL_DOCUMENTS_TERM, locate_terms, match_terms
from tonewire.operators.sentiment import score_tokens
from tonewire.operators.tweets import label_links, label_mentions
from tonewire.operators.watchlist import Watchlist
from tonewire.plans.reports import REPORT_TERMS
from tonewire.sources.storage import checkpoint


@job
def term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polarity counts and the mean score of the tweets that mention each watchlist term."""
    archive = Archive(spark, data_dir)
    watchlist = archive.watchlist()
    mentions = label_mentions(archive.tweets(), archive.lexicon(), watchlist)
    sentiment_by_term = mentions.groupBy("term").agg(
        *polarity_counts(), avg("score").alias("mean_score")
    )
    return (
        watchlist.terms()
        .select("term")
        .join(sentiment_by_term, "term", "left")
        .fillna(0, POLARITY_COLUMNS)
    )


@job
def source_term_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each news source's mean sentiment score for a watchlist term with that of all other sources."""
    archive = Archive(spark, data_dir)
    snapshots = archive.articles("url", "source", *TEXT_FIELDS).withColumn(
        "tokens", article_words()
    )
    with_terms = archive.watchlist().find(
        score_tokens(snapshots, archive.lexicon()), array_join("tokens", " ")
    )
    articles = get_latest_articles(
        with_terms, col("source.name").alias("source_name"), "score", "terms"
    )
    by_source = checkpoint(
        articles.filter(col("source_name").isNotNull())
        .withColumn("term", explode("terms"))
        .groupBy("term", "source_name")
        .agg(count("*").alias("article_count"), F.sum("score").alias("total"))
    )
    totals = by_source.groupBy("term").agg(
        F.sum("article_count").alias("all_count"), F.sum("total").alias("all_total")
    )
    article_count = col("article_count")
    score_sum = col("total")
    return lookup(by_source, totals, "term").select(
        "term",
        "source_name",
        "article_count",
        (score_sum / article_count).alias("mean_score"),
        try_divide(
            col("all_total") - score_sum, col("all_count") - article_count
        ).alias("others_mean_score"),
    )


@job
def term_context_sentiment(
    spark: SparkSession, data_dir: str, context: int = 5
) -> DataFrame:
    """Score each watchlist term from the lexicon hits within ``context`` words of its mentions in the news."""
    archive = Archive(spark, data_dir)
    articles = archive.lexicon().mark(
        archive.articles().select(article_words().alias("words")), "words"
    )

    def count_hits(mention: Column, side: str) -> Column:
        before = slice_array(
            f"{side}_marks", mention["start"] - context, mention["start"]
        )
        after = slice_array(f"{side}_marks", mention["stop"], mention["stop"] + context)
        return size(array_remove(concat(before, after), False)).alias(side)

    context_hits = transform(
        "mentions",
        lambda mention: struct(
            mention["term"].alias("term"), *(count_hits(mention, s) for s in SIDES)
        ),
    )
    totals = (
        locate_terms(articles, archive.watchlist())
        .select(inline(context_hits))
        .groupBy("term")
        .agg(
            count("*").alias("mentions"),
            *(F.sum(side).alias(f"{side}_hits") for side in SIDES),
        )
    )
    return totals.withColumn(
        "tone", (col("positive_hits") - col("negative_hits")) / col("mentions")
    )


@job
def term_news_vs_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily count and share of articles and tweets that mention each watchlist term."""
    archive = Archive(spark, data_dir)
    articles = with_clean_text(archive.articles("published_at", *TEXT_FIELDS))
    news = articles.select(lit("article"), utc_day("published_at"), "clean")
    tweets = archive.tweets().select(
        lit("tweet"), utc_day("created_at"), normalize_text("text")
    )
    texts = (
        news.union(tweets)
        .toDF("feed", "mention_day", "clean")
        .dropna(subset=["mention_day"])
    )

    feeds = ("article", "tweet")
    counts = (
        match_terms(texts, archive.watchlist(), with_total=True)
        .groupBy("term", "mention_day")
        .agg(*(count_if(col("feed") == feed).alias(f"{feed}_count") for feed in feeds))
    )
    # Each window partition has one row per term, and its maximum count is the all-documents total.
    by_day = Window.partitionBy("mention_day")
    shares = {
        f"{feed}_share": try_divide(
            f"{feed}_count", F.max(f"{feed}_count").over(by_day)
        )
        for feed in feeds
    }
    return counts.withColumns(shares).filter(col("term") != ALL_DOCUMENTS_TERM)


@job
def news_tweet_lead_lag(
    spark: SparkSession, data_dir: str, max_lag: int = 24
) -> DataFrame:
    """Compute the cross-correlation of hourly news and tweet counts for each watchlist term and lag.

    A positive lag means that tweets follow the news. The series covers every hour in the combined range of both feeds,
    but hours without mentions add nothing to the sums and need no rows. Correlation is null for a constant series.
    """
    archive = Archive(spark, data_dir)
    articles = with_clean_text(archive.articles("published_at", *TEXT_FIELDS))
    news = articles.select(lit(1), period_number("published_at", HOUR), "clean")
    tweets = archive.tweets().select(
        lit(-1), period_number("created_at", HOUR), normalize_text("text")
    )
    texts = news.union(tweets).toDF("side", "hour", "clean").dropna(subset=["hour"])
    by_hour = match_terms(texts, archive.watchlist(), with_total=True).groupBy(
        "term", "side", "hour"
    )
    hourly = checkpoint(by_hour.agg(count("*").cast("decimal(14, 0)").alias("n")))
    first, last = (
        hour or 0 for hour in hourly.agg(F.min("hour"), F.max("hour")).first()
    )
    hourly = hourly.filter(col("term") != ALL_DOCUMENTS_TERM)

    # Each hour pairs with hour + side * lag, so its inclusion depends only on its distance from the range boundaries.
    hour = col("hour")
    lag = col("lag_hours")
    n = col("n")
    bounds = greatest(first - hour, lit(-max_lag)).alias("back"), least(
        last - hour, lit(max_lag)
    ).alias("on")
    partial_sums = hourly.groupBy("term", "side", *bounds).agg(
        F.sum(n).alias("sum"), F.sum(n * n).alias("squares")
    )
    is_paired = (col("side") * lag).between(col("back"), col("on")).cast("int")
    moments = (
        F.sum(when(col("side") == side, is_paired * col(moment))).alias(
            f"{feed}_{moment}"
        )
        for feed, side in (("news", 1), ("tweet", -1))
        for moment in ("sum", "squares")
    )
    lags = explode(sequence(lit(-max_lag), lit(max_lag)))
    sums = (
        partial_sums.withColumn("lag_hours", lags)
        .groupBy("term", "lag_hours")
        .agg(*moments)
        .dropna()
    )

    # Bin the hours for the range join: paired hours always fall in the same or adjacent bins.
    hour_bin = floor(hour / (max_lag + 1))
    news_bins = hourly.filter("side = 1").withColumn(
        "block", explode(sequence(hour_bin - 1, hour_bin + 1))
    )
    tweet_bins = hourly.filter("side = -1").select(
        "term", hour_bin.alias("block"), hour.alias("later"), n.alias("m")
    )
    pairs = news_bins.join(tweet_bins, ["term", "block"]).withColumn(
        "lag_hours", (col("later") - hour).cast("int")
    )
    products = (
        pairs.filter(F.abs(lag) <= max_lag)
        .groupBy("term", "lag_hours")
        .agg(expr("sum(n * m) AS products"))
    )

    num_hours = last - first + 1 - F.abs(lag)
    covariance = num_hours * coalesce("products", lit(0)) - expr("news_sum * tweet_sum")
    news_spread, tweet_spread = (
        sqrt(num_hours * col(f"{feed}_squares") - expr(f"{feed}_sum * {feed}_sum"))
        for feed in ("news", "tweet")
    )
    correlation = round_score(
        try_divide(covariance.cast("double"), news_spread * tweet_spread)
    )
    return sums.join(products, ["term", "lag_hours"], "left").select(
        "term", lag, correlation.alias("correlation")
    )


@job
def linked_article_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets that link to each article, by polarity."""
    archive = Archive(spark, data_dir)
    reactions = (
        label_links(archive.tweets(), archive.lexicon())
        .groupBy("url")
        .agg(*polarity_counts(), F.min("created_at").alias("first_tweet_at"))
    )
    articles = get_latest_articles(archive.articles("url", "title"), "title")
    return articles.join(reactions, "url", "left").fillna(0, POLARITY_COLUMNS)


@job
def sentiment_around_headlines(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = REPORT_TERMS,
    hours: int = 6,
) -> DataFrame:
    """Compare tweet sentiment on a term in the hours before and after each headline that mentions it.

    To avoid joining headlines to tweets, running totals are computed over each term's tweet timeline. Each headline
    probes the totals at three timestamps, and the differences give the before and after windows.
    """
    archive = Archive(spark, data_dir)
    watchlist = Watchlist.from_terms(spark, terms)
    timestamped_tweets = archive.tweets().filter(col("created_at").isNotNull())
    tweet_stats = (
        label_mentions(timestamped_tweets, archive.lexicon(), watchlist)
        .groupBy("term", unix_micros("created_at").alias("at"))
        .agg(count("*").alias("tweets"), F.sum("score").alias("score"))
    )
    articles = get_latest_articles(
        archive.articles("url", "title", "published_at"), "title", "published_at"
    )
    headlines = articles.filter(col("published_at").isNotNull()).withColumn(
        "clean", normalize_text("title")
    )
    probes = (
        match_terms(headlines, watchlist)
        .withColumn("step", explode(lit([-1, 0, 1])))
        .select(
            "term",
            "url",
            "step",
            (unix_micros("published_at") + col("step") * hours * HOUR).alias("at"),
        )
    )
    # Probes sort before tweets with the same timestamp, so windows are start-inclusive and end-exclusive.
    timeline = tweet_stats.unionByName(probes, allowMissingColumns=True).fillna(
        0, ["tweets", "score"]
    )
    timeline = checkpoint(timeline.withColumn("is_tweet", col("url").isNull()))
    totals = running_totals(
        timeline, ["term", "at", "is_tweet", "url"], ["tweets", "score"]
    )

    def sum_in_window(column: str, start_step: int) -> Column:
        sign = when(col("step") == start_step + 1, 1).when(
            col("step") == start_step, -1
        )
        return F.sum(sign * col(column))

    return (
        totals.filter(~col("is_tweet"))
        .groupBy("url", "term")
        .agg(
            sum_in_window("tweets", -1).alias("tweets_before"),
            sum_in_window("tweets", 0).alias("tweets_after"),
            try_divide(sum_in_window("score", -1), sum_in_window("tweets", -1)).alias(
                "score_before"
            ),
            try_divide(sum_in_window("score", 0), sum_in_window("tweets", 0)).alias(
                "score_after"
            ),
        )
    )
