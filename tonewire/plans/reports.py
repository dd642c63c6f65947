"""File-to-file jobs that read raw JSON tweets and news and write four CSV reports.

Each report is written to its own directory under ``output_dir``, overwriting any previous or interrupted run.
Nothing else in ``output_dir`` is modified. The two reports that grow with the input are written in parallel, as
part files whose names sort in row order. With ``single_file``, every report is exactly one file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tonewire.functions.text import word_count
from tonewire.operators.articles import TEXT_FIELDS, flatten_articles, with_clean_text
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.ordering import number_rows
from tonewire.operators.relevance import (
    compute_match_statistics,
    match_terms,
    build_postings,
    term_frequency,
)
from tonewire.operators.sentiment import DEFAULT_RULES, Rules, is_usable, score_posts
from tonewire.operators.watchlist import Watchlist, clean_term
from tonewire.sources.feeds import read_news, read_posts
from tonewire.sources.files import (
    to_single_sorted_partition,
    read_csv,
    read_csv_records,
    write_csv,
)
from tonewire.sources.storage import (
    checkpoint,
    exists,
    glob_paths,
    require_inputs,
    stage,
)

log = logging.getLogger(__name__)

# Default terms for the IDF report, and the default term for the frequency and top-article reports.
REPORT_TERMS = ("Canada", "Halifax", "University", "Dalhousie University", "Business")
FOCUS_TERM = "Canada"

REPORTS = ("sentiment_report", "idf_report", "frequency_report", "top_article_report")
SENTIMENT, IDF, FREQUENCY, TOP_ARTICLE = REPORTS

# Index of the field that identifies a record in each report.
_ID_FIELDS = {SENTIMENT: 0, IDF: 1, FREQUENCY: 0}

# Schema of the row-number offsets per file block, and the maximum number of offset rows to broadcast.
_BLOCK_OFFSET_SCHEMA = pa.schema(
    {
        "block": pa.struct({"file": pa.string(), "block": pa.int64()}),
        "shift": pa.int64(),
    }
)
_MAX_COLLECTED_BLOCKS = 100_000


@dataclass(frozen=True)
class SentimentReport:
    """The report rows and the input record count before filtering, including malformed records."""

    rows: DataFrame
    records_read: int


def sentiment_report(
    posts: DataFrame,
    lexicon: Lexicon,
    rules: Rules = DEFAULT_RULES,
    order_by: str | None = None,
) -> SentimentReport:
    """Build an ordered report of usable posts with their tokens, sentiment words and polarity.

    Rows are sorted by the ``order_by`` column, defaulting to the input order from ``read_posts``. A post
    without tokens is kept as a row of nulls and is not numbered.
    """
    has_polarity = col("polarity").isNotNull()
    scored = stage(
        score_posts(posts, lexicon, rules).select(
            col(order_by or "position").alias("position"),
            is_usable().alias("usable"),
            # The ID increments only when evaluated, so numbered posts get consecutive IDs within each task.
            when(is_usable() & has_polarity, monotonically_increasing_id()).alias(
                "tweetNumber"
            ),
            _join_distinct_words("tokens", " ").alias("tweet"),
            concat(
                lit("["), _join_distinct_words("positive_words", ", "), lit("]")
            ).alias("positiveWords"),
            concat(
                lit("["), _join_distinct_words("negative_words", ", "), lit("]")
            ).alias("negativeWords"),
            "polarity",
        )
    )
    if order_by:
        numbered = number_rows(
            scored.filter("usable").orderBy("position"),
            "tweetNumber",
            where=has_polarity,
        )
        return SentimentReport(numbered.drop("position", "usable"), scored.count())
    return _number_by_file_block(scored)


def idf_report(matches: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each term's document frequency and IDF in a single partition, in watchlist order.

    ``matches`` is the output of ``match_terms`` with ``with_total=True``.
    """
    statistics = compute_match_statistics(matches, watchlist)
    return to_single_sorted_partition(statistics, ["term_pos"]).select(
        col("total_documents").alias("totalDocuments"),
        col("term").alias("searchQuery"),
        col("document_frequency").alias("documentFrequency"),
        col("ratio").alias("frequencyPerTotalDocuments"),
        col("idf").alias("inverseDocumentFrequency"),
    )


def find_articles_with_term(articles: DataFrame, term: str) -> DataFrame:
    """Return the articles that contain ``term``, with its frequency and density in each."""
    return build_postings(
        with_clean_text(articles), Watchlist.from_terms(articles.sparkSession, [term])
    )


def frequency_report(
    matches: DataFrame, order_by: Sequence[str] = ("position", "pos")
) -> DataFrame:
    """Number the rows of ``find_articles_with_term`` in input order, with term frequency and article length."""
    ordered = matches.orderBy(*order_by).select(
        col("frequency").cast("double"),
        col("total_words").cast("double").alias("totalWordsInArticle"),
    )
    return number_rows(ordered, "articleNumber").select(
        "articleNumber", *ordered.columns
    )


def find_highest_density_article(
    matches: DataFrame, order_by: Sequence[str] = ("position", "pos")
) -> DataFrame:
    """Return the highest-density row of ``find_articles_with_term``, if any, breaking ties by ``order_by``."""
    return checkpoint(matches.orderBy(desc("density"), *order_by).limit(1))


def write_sentiment_report(
    spark: SparkSession,
    tweets_path: str,
    positive_path: str,
    negative_path: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    single_file: bool = False,
) -> SentimentReport:
    """Run the tweet job: label JSON-lines tweets using two word lists, write the report and read it back."""
    require_inputs(
        spark,
        tweets=tweets_path,
        positive_words=positive_path,
        negative_words=negative_path,
    )
    lexicon = Lexicon.from_files(spark, positive_path, negative_path)
    report = sentiment_report(read_posts(spark, tweets_path), lexicon, rules)
    log.info("Read %d tweet records from %s", report.records_read, tweets_path)
    return replace(
        report,
        rows=_write_and_read_back(report.rows, output_dir, SENTIMENT, single_file),
    )


def write_idf_report(
    spark: SparkSession,
    news_path: str,
    output_dir: str,
    terms: Sequence[str] = REPORT_TERMS,
) -> DataFrame:
    """Compute term statistics from JSON-lines news files and write the IDF report as a single file."""
    articles = with_clean_text(_read_articles(spark, news_path))
    watchlist = Watchlist.from_terms(spark, terms)
    report_df = idf_report(match_terms(articles, watchlist, with_total=True), watchlist)
    return _write_and_read_back(report_df, output_dir, IDF)


def write_frequency_report(
    spark: SparkSession,
    news_path: str,
    output_dir: str,
    term: str = FOCUS_TERM,
    single_file: bool = False,
) -> DataFrame:
    """Write the frequency of ``term`` for each matching article in JSON-lines news files."""
    matches = find_articles_with_term(_read_articles(spark, news_path), term)
    report_df = frequency_report(checkpoint(matches.drop(*TEXT_FIELDS)))
    write_csv(report_df, output_dir, FREQUENCY, single_file)
    return report_df


def write_top_article_report(
    spark: SparkSession, news_path: str, output_dir: str, term: str = FOCUS_TERM
) -> DataFrame:
    """Read JSON-lines news and write the raw text of the article with the highest term density as a single file."""
    report_df = find_highest_density_article(
        find_articles_with_term(_read_articles(spark, news_path), term)
    ).select(*TEXT_FIELDS)
    write_csv(report_df, output_dir, TOP_ARTICLE)
    return report_df


def write_news_reports(
    spark: SparkSession,
    news_path: str,
    output_dir: str,
    terms: Sequence[str] = REPORT_TERMS,
    focus_term: str = FOCUS_TERM,
    single_file: bool = False,
) -> DataFrame:
    """Run the news job: write the IDF, frequency and top-article reports and return a one-row summary.

    The summary contains ``total_documents`` and ``matching_documents``, plus the top article's
    ``max_density``, ``article_number`` in the frequency report and text fields. The input is
    parsed once into a staged table of matches, from which all three reports are built.
    """
    articles = with_clean_text(_read_articles(spark, news_path))
    watchlist = Watchlist.from_terms(spark, terms)
    is_focus_term = col("term") == clean_term(lit(focus_term))
    count_cols = term_frequency().alias("frequency"), word_count("clean").alias(
        "total_words"
    )
    article_col = when(
        is_focus_term, struct("position", "pos", *count_cols, *TEXT_FIELDS)
    ).alias("article")
    all_matches = match_terms(
        articles, Watchlist.from_terms(spark, [*terms, focus_term]), with_total=True
    )
    all_matches = stage(all_matches.select("term", article_col))

    statistics = _write_and_read_back(
        idf_report(all_matches.select("term"), watchlist), output_dir, IDF
    )
    focus_matches = (
        all_matches.filter(is_focus_term)
        .select("article.*")
        .withColumn("density", try_divide("frequency", "total_words"))
    )
    write_csv(frequency_report(focus_matches), output_dir, FREQUENCY, single_file)
    top_article = find_highest_density_article(focus_matches)
    write_csv(top_article.select(*TEXT_FIELDS), output_dir, TOP_ARTICLE)

    sort_key = struct("position", "pos")
    flagged = focus_matches.select(
        "density",
        (sort_key <= top_article.select(sort_key).scalar()).alias("up_to_top"),
    )
    summary = flagged.agg(
        count("*").alias("matching_documents"),
        F.max("density").alias("max_density"),
        F.sum(col("up_to_top").cast("bigint")).alias("article_number"),
    )
    return summary.select(
        statistics.agg(F.max("totalDocuments")).scalar().alias("total_documents"),
        *summary.columns,
        top_article.select(struct(*TEXT_FIELDS)).scalar().alias("top"),
    ).select("total_documents", *summary.columns, "top.*")


def write_all_reports(
    spark: SparkSession,
    tweets_path: str,
    news_path: str,
    positive_path: str,
    negative_path: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    terms: Sequence[str] = REPORT_TERMS,
    focus_term: str = FOCUS_TERM,
    single_file: bool = False,
) -> DataFrame:
    """Run the tweet job, then the news job, and return ``(report, header, row_count)`` from the written files."""
    require_inputs(
        spark,
        tweets=tweets_path,
        news=news_path,
        positive_words=positive_path,
        negative_words=negative_path,
    )
    write_sentiment_report(
        spark, tweets_path, positive_path, negative_path, output_dir, rules, single_file
    )
    write_news_reports(spark, news_path, output_dir, terms, focus_term, single_file)
    return reduce(
        DataFrame.unionByName,
        (_summarize_report(spark, output_dir, report) for report in REPORTS),
    )


def run_report_jobs(
    spark: SparkSession,
    output_dir: str,
    tweet_inputs: tuple[str, str, str] | None = None,
    news_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
    terms: Sequence[str] = REPORT_TERMS,
    focus_term: str = FOCUS_TERM,
    single_file: bool = False,
) -> DataFrame:
    """Run the tweet job, the news job or both, depending on the inputs given, and return one summary row per job.

    ``tweet_inputs`` holds the paths of the tweets, the positive words and the negative words. Each row has ``job``,
    ``reports_written`` and ``records_read``. The news row adds the top article's density, number and text fields.
    """
    tweet_paths = dict(
        zip(("tweets", "positive_words", "negative_words"), tweet_inputs or ())
    )
    if not tweet_paths and not news_path:
        raise ValueError("Give the inputs of at least one job.")
    require_inputs(spark, **({"news": news_path} if news_path else {}), **tweet_paths)

    def build_summary_columns(
        job_name: str, reports: Sequence[str], record_count: Column
    ) -> tuple[Column, ...]:
        reports_written = lit(
            sum(exists(spark, f"{output_dir}/{report}") for report in reports)
        )
        return (
            lit(job_name).alias("job"),
            reports_written.alias("reports_written"),
            record_count.cast("bigint").alias("records_read"),
        )

    summaries = []
    if tweet_inputs:
        report = write_sentiment_report(
            spark, *tweet_inputs, output_dir, rules, single_file
        )
        summaries.append(
            spark.range(1).select(
                *build_summary_columns("tweets", [SENTIMENT], lit(report.records_read))
            )
        )
    if news_path:
        summary = write_news_reports(
            spark, news_path, output_dir, terms, focus_term, single_file
        )
        news_cols = build_summary_columns(
            "news", [IDF, FREQUENCY, TOP_ARTICLE], col("total_documents")
        )
        summaries.append(
            summary.select(*news_cols, "max_density", "article_number", *TEXT_FIELDS)
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )


def read_report_records(
    spark: SparkSession, output_dir: str, reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Read reports as a downstream consumer would, returning ``(report, record_no, record_id, file_count)`` rows.

    ``record_no`` is the record's position in the file. Record 0 is the header, whose ID is the entire line. Other
    records are identified by their tweet number, term or article number, where they have one.
    """

    def read_records(report: str) -> DataFrame:
        report_dir = f"{output_dir}/{report}"
        records = read_csv_records(spark, report_dir)
        id_field = (
            col("fields")[_ID_FIELDS[report]] if report in _ID_FIELDS else lit(None)
        )
        record_id = when(col("record_no") == 0, array_join("fields", ",")).otherwise(
            id_field
        )
        file_count = lit(len(glob_paths(spark, f"{report_dir}/*.csv")))
        return records.select(lit(report), "record_no", record_id, file_count)

    require_inputs(spark, **{report: f"{output_dir}/{report}" for report in reports})
    return reduce(DataFrame.union, map(read_records, reports)).toDF(
        "report", "record_no", "record_id", "file_count"
    )


def _number_by_file_block(scored: DataFrame) -> SentimentReport:
    """Convert per-task IDs to global row numbers without copying the rows. Collects one row per file block."""
    with_block = scored.withColumn("block", struct("position.file", "position.block"))
    aggregations = (
        count("*").alias("records"),
        count("tweetNumber").alias("numbered"),
        F.min("tweetNumber").alias("first"),
    )
    blocks = sorted(with_block.groupBy("block").agg(*aggregations).collect())
    start_numbers = accumulate((block.numbered for block in blocks), initial=1)
    offset_data = {
        "block": [block.block.asDict() for block in blocks],
        "shift": [
            start - (block.first or 0) for start, block in zip(start_numbers, blocks)
        ],
    }
    offsets = scored.sparkSession.createDataFrame(
        pa.table(offset_data, _BLOCK_OFFSET_SCHEMA)
    )
    with_offset = lookup(
        with_block.filter("usable"),
        offsets,
        "block",
        small=len(blocks) <= _MAX_COLLECTED_BLOCKS,
    )
    numbered = with_offset.withColumn(
        "tweetNumber", col("tweetNumber") + col("shift")
    ).orderBy("position")
    return SentimentReport(
        numbered.drop("block", "shift", "position", "usable"),
        sum(block.records for block in blocks),
    )


def _write_and_read_back(
    df: DataFrame, output_dir: str, report: str, single_file: bool = False
) -> DataFrame:
    return read_csv(
        df.sparkSession, write_csv(df, output_dir, report, single_file), df.schema
    )


def _read_articles(spark: SparkSession, news_path: str) -> DataFrame:
    require_inputs(spark, news=news_path)
    return flatten_articles(read_news(spark, news_path))


def _join_distinct_words(words_col: str, separator: str) -> Column:
    """Join the distinct words in ASCII order into one string, or return null if there are none."""
    return when(
        size(words_col) > 0,
        array_join(sort_array(array_distinct(words_col)), separator),
    )


def _summarize_report(spark: SparkSession, output_dir: str, report: str) -> DataFrame:
    records = read_csv(spark, f"{output_dir}/{report}")
    return records.agg(count("*").alias("row_count")).select(
        lit(report).alias("report"),
        lit(",".join(records.columns)).alias("header"),
        "row_count",
    )
