"""Live tables built from the news response stream, alone or joined with the tweet stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, unix_micros

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.time import HOUR, period_number
from tonewire.operators import relevance
from tonewire.operators.articles import ARTICLE_KEY, flatten_articles, with_clean_text
from tonewire.operators.joins import lookup
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.tweets import label_links
from tonewire.operators.watchlist import Watchlist
from tonewire.plans.reports import REPORT_TERMS
from tonewire.sources.loads import KeyedTable, LoadLog
from tonewire.sources.storage import checkpoint, resolve_output_dir, write_table
from tonewire.streaming.live import LiveTable, for_each_batch, upsert_by_key

_LINKS_SCHEMA = (
    "url string, created_at timestamp, row_no bigint, polarity string, period bigint"
)
_PUBLICATIONS_SCHEMA = "url string, published_at timestamp, period bigint"
_REACTIONS_SCHEMA = "url string, published_at timestamp, row_no bigint, polarity string"


def live_idf(responses: DataFrame, watchlist: Watchlist, output_dir: str) -> LiveTable:
    """Maintain ``term_idf``: the IDF report over all articles so far, refreshed after each batch."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("term").agg(
            F.sum("document_frequency").alias("document_frequency")
        )

    schema = "term string, document_frequency bigint"
    counts_table = KeyedTable(
        responses.sparkSession, f"{output_dir}/term_idf_counts", schema, merge_counts
    )

    def build_report() -> DataFrame:
        counts = counts_table.read()
        statistics = relevance.describe_terms(
            counts, watchlist, relevance.total_documents(counts)
        )
        return statistics.select("term", "total_documents", "document_frequency", "idf")

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        matches = relevance.match_terms(
            with_clean_text(flatten_articles(batch_df)), watchlist, with_total=True
        )
        counts_table.apply(
            batch_id, matches.select("term", lit(1).alias("document_frequency"))
        )
        write_table(build_report(), output_dir, "term_idf")

    return LiveTable(
        for_each_batch(responses, output_dir, "term_idf", write_batch), build_report
    )


def live_top_articles(
    responses: DataFrame, watchlist: Watchlist, output_dir: str
) -> LiveTable:
    """Maintain ``top_articles``: the highest-density article per term, with ties going to the earliest in the archive."""
    article_columns = (*ARTICLE_KEY, "density", "title")

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return relevance.build_postings(
            with_clean_text(flatten_articles(batch_df)), watchlist
        ).select("term", *article_columns)

    def select_top_articles(candidates: DataFrame) -> DataFrame:
        top_article = min_by(
            struct(*article_columns), struct(-col("density"), *ARTICLE_KEY)
        )
        return (
            candidates.groupBy("term")
            .agg(top_article.alias("best"))
            .select("term", "best.*")
        )

    schema = "term string, response_no bigint, pos int, density double, title string"
    return upsert_by_key(
        responses,
        output_dir,
        "top_articles",
        prepare_batch,
        schema,
        select_top_articles,
    )


def live_article_reactions(
    tweets: DataFrame,
    responses: DataFrame,
    lexicon: Lexicon,
    output_dir: str,
    window_hours: int = 24,
) -> LiveTable:
    """Maintain ``article_reactions``: labelled tweets that link to an article within ``window_hours`` after publication.

    Either side of the join can arrive arbitrarily late, so both are retained indefinitely. They are kept in tables
    because the state store would send all links to a viral article to one task. Each batch appends its new links
    joined to all publications, plus earlier links joined to its new publications. Both sides are partitioned by
    period, so a batch reads only the periods it affects.
    """
    spark = tweets.sparkSession
    table_name = "article_reactions"
    window_micros = window_hours * HOUR
    links = LoadLog(spark, f"{output_dir}/{table_name}_links", _LINKS_SCHEMA, "period")
    publications = LoadLog(
        spark, f"{output_dir}/{table_name}_publications", _PUBLICATIONS_SCHEMA, "period"
    )
    reactions = LoadLog(spark, f"{output_dir}/{table_name}", _REACTIONS_SCHEMA)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        labelled_links = label_links(batch_df.drop("url"), lexicon)
        link_periods = links.append(
            batch_id,
            labelled_links.select("url", "created_at", "row_no", "polarity", "period"),
        )
        publication_periods = publications.append(
            batch_id,
            batch_df.select("url", "published_at", "period").dropna().distinct(),
        )

        is_current = col("load_id") == batch_id
        is_earlier = col("load_id") < batch_id
        new_link_matches = _join_within_window(
            links.read(link_periods, is_current),
            publications.read(link_periods).distinct(),
            window_micros,
        )
        new_publications = publications.read(publication_periods, is_current).subtract(
            publications.read(publication_periods, is_earlier)
        )
        reactions.append(
            batch_id,
            new_link_matches.union(
                _join_within_window(
                    links.read(publication_periods, is_earlier),
                    new_publications,
                    window_micros,
                )
            ),
        )

    posts = tweets.filter(col("text").contains("http")).select(
        "row_no",
        "created_at",
        "text",
        period_number("created_at", window_micros).alias("period"),
    )
    # A publication can match links from its own period or the next one.
    period = period_number("published_at", window_micros)
    articles = flatten_articles(responses).select(
        "url", "published_at", explode(array(period, period + 1)).alias("period")
    )
    combined_stream = posts.dropna().unionByName(
        articles.dropna(), allowMissingColumns=True
    )
    return LiveTable(
        for_each_batch(combined_stream, output_dir, table_name, write_batch),
        reactions.read,
    )


def _join_within_window(
    links: DataFrame, publications: DataFrame, window_micros: int
) -> DataFrame:
    """Join links to publications on URL and period, keeping links posted less than ``window_micros`` after publication."""
    join_key = struct("url", "period").alias("key")
    keyed_links = links.select(join_key, "created_at", "row_no", "polarity")
    joined = lookup(
        keyed_links, checkpoint(publications.select(join_key, "published_at")), "key"
    )
    delay_micros = unix_micros("created_at") - unix_micros("published_at")
    return joined.filter((delay_micros >= 0) & (delay_micros < window_micros)).select(
        "key.url", "published_at", "row_no", "polarity"
    )


@job
def stream_idf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: Sequence[str] = REPORT_TERMS,
) -> DataFrame:
    """Update the IDF report for the given terms as news responses arrive."""
    responses = Archive(spark, data_dir, streaming=True).responses()
    return live_idf(
        responses,
        Watchlist.from_terms(spark, terms),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


@job
def stream_top_article(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the highest-density article for each watchlist term as news responses arrive."""
    archive = Archive(spark, data_dir, streaming=True)
    return live_top_articles(
        archive.responses(), archive.watchlist(), resolve_output_dir(spark, output_dir)
    ).catch_up()


@job
def stream_article_reactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the tweet and news streams, and label tweets that link to an article within a day after publication."""
    archive = Archive(spark, data_dir, streaming=True)
    responses = archive.responses("url", "published_at")
    resolved_dir = resolve_output_dir(spark, output_dir)
    return live_article_reactions(
        archive.tweets(), responses, archive.lexicon(), resolved_dir
    ).catch_up()
