"""Jobs that compute statistics for watchlist words and phrases in news articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tonewire.archive import ARTICLE_FIELDS, Archive
from tonewire.catalog import job
from tonewire.functions.arrays import slice_array
from tonewire.functions.text import normalize_text, word_count
from tonewire.functions.time import utc_day
from tonewire.operators import relevance
from tonewire.operators.articles import (
    ARTICLE_KEY,
    TEXT_FIELDS,
    article_words,
    get_latest_articles,
    with_clean_text,
)
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import top_per_group
from tonewire.operators.relevance import ALL_DOCUMENTS_TERM
from tonewire.operators.watchlist import Watchlist, clean_term
from tonewire.plans.reports import REPORT_TERMS
from tonewire.sources.storage import checkpoint, resolve_output_dir, write_table

# Default search terms for plain-text documents.
DOCUMENT_TERMS = ("the", "of the", "anan", "worthless", "license", "canada")


@job
def article_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text cleaned for term search, with the reports' word count and the exact word count."""
    null_field_count = sum(col(field).isNull().cast("int") for field in TEXT_FIELDS)
    return _clean_articles(Archive(spark, data_dir)).select(
        *ARTICLE_KEY,
        col("clean").alias("clean_text"),
        word_count("clean").alias("total_words"),
        (word_count("clean", exact=True) - null_field_count).alias("exact_words"),
    )


@job
def watchlist_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every watchlist term using the IDF report's rules."""
    archive = Archive(spark, data_dir)
    statistics = relevance.compute_term_statistics(
        _clean_articles(archive), archive.watchlist()
    )
    return statistics.select(
        "term", "term_pos", "total_documents", "document_frequency", "ratio", "idf"
    )


@job
def whole_word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term statistics using the conventional rules: whole-word matching, null fields skipped and exact IDF."""
    archive = Archive(spark, data_dir)
    articles = with_clean_text(archive.articles(), null_text=None)
    occurrences = F.sum(relevance.term_frequency(whole_words=True)).alias("occurrences")
    statistics = relevance.compute_term_statistics(
        articles, archive.watchlist(), occurrences, whole_words=True, exact=True
    )
    return statistics.fillna(0, ["occurrences"]).select(
        "term", "total_documents", "document_frequency", "occurrences", "idf"
    )


@job
def term_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each watchlist term's statistics and numbered postings to ``term_postings``; return a flattened view."""
    archive = Archive(spark, data_dir)
    postings = checkpoint(
        _postings(archive).select("term", *ARTICLE_KEY, "frequency", "total_words")
    )
    counts = relevance.document_frequency(postings)
    statistics = relevance.describe_terms(
        counts, archive.watchlist(), lit(archive.article_count())
    )
    nested = relevance.nest_postings(
        relevance.number_matches(postings, ARTICLE_KEY), statistics
    )
    stored = write_table(nested, resolve_output_dir(spark, output_dir), "term_postings")
    return stored.select("term", "document_frequency", inline_outer("postings"))


@job
def term_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of every watchlist term in every article that contains it."""
    archive = Archive(spark, data_dir)
    postings = checkpoint(_postings(archive).select("term", *ARTICLE_KEY, "density"))
    return relevance.with_tf_idf(postings, archive.article_count()).withColumnRenamed(
        "density", "relative_frequency"
    )


@job
def top_articles_per_term(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top articles for every watchlist term, ranked separately by density and by raw frequency."""
    detail_cols = [*ARTICLE_KEY, "frequency", "total_words", "title"]
    metrics = create_map(
        lit("density"), "density", lit("frequency"), col("frequency").cast("double")
    )
    candidates = _postings(Archive(spark, data_dir)).select(
        "term", *detail_cols, explode(metrics).alias("ranked_by", "measure")
    )
    ranked = top_per_group(
        candidates, ["term", "ranked_by"], [desc("measure"), *ARTICLE_KEY], top
    )
    return ranked.select("term", "ranked_by", "place", *detail_cols)


@job
def document_term_relevance(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DOCUMENT_TERMS
) -> DataFrame:
    """Return each term's document frequency, IDF and highest-density document across long plain-text documents."""
    documents = (
        Archive(spark, data_dir)
        .table("documents")
        .withColumn("clean", normalize_text("text"))
    )
    watchlist = Watchlist.from_terms(spark, terms)
    top_document = min_by(
        struct("doc_id", "frequency", "total_words"), struct(-col("density"), "doc_id")
    )
    counts = (
        relevance.build_postings(documents, watchlist)
        .groupBy("term")
        .agg(count("*").alias("document_frequency"), top_document.alias("best"))
    )
    return relevance.describe_terms(
        counts, watchlist, documents.agg(count("*")).scalar()
    ).select(
        "term",
        "document_frequency",
        "idf",
        col("best.doc_id").alias("top_doc_id"),
        "best.frequency",
        "best.total_words",
    )


@job
def term_concordance(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = REPORT_TERMS,
    context: int = 5,
) -> DataFrame:
    """List every whole-word mention of the given terms with up to ``context`` words on each side."""
    articles = (
        Archive(spark, data_dir)
        .articles()
        .select(*ARTICLE_KEY, article_words().alias("words"))
    )
    concordance_lines = transform(
        "mentions",
        lambda mention: struct(
            mention["term"].alias("term"),
            mention["start"].alias("word_no"),
            array_join(
                slice_array("words", mention["start"] - context, mention["start"]), " "
            ).alias("words_before"),
            array_join(
                slice_array("words", mention["stop"], mention["stop"] + context), " "
            ).alias("words_after"),
        ),
    )
    with_mentions = relevance.locate_terms(articles, Watchlist.from_terms(spark, terms))
    return with_mentions.select(*ARTICLE_KEY, inline(concordance_lines)).select(
        "term", *ARTICLE_KEY, "word_no", "words_before", "words_after"
    )


@job
def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article co-occurrence counts and lift for pairs of watchlist terms.

    Articles are first aggregated by their set of matched terms. Pairs are generated only within each
    term set, never between articles, so every generated pair contributes to the result.
    """
    archive = Archive(spark, data_dir)
    with_terms = archive.watchlist().find(_clean_articles(archive), col("clean"))
    term_sets = checkpoint(
        with_terms.groupBy(sort_array("terms").alias("terms")).count()
    )
    term_counts = checkpoint(
        term_sets.select(explode("terms"), "count").groupBy("col").sum("count")
    )
    pairs = (
        term_sets.select("*", posexplode("terms").alias("at", "term_a"))
        .withColumn("term_b", explode(F.slice("terms", col("at") + 2, size("terms"))))
        .groupBy("term_a", "term_b")
        .agg(F.sum("count").alias("together"))
    )
    for suffix in "ab":
        pairs = lookup(
            pairs,
            term_counts.toDF(f"term_{suffix}", f"articles_{suffix}"),
            f"term_{suffix}",
        )
    total_articles = term_sets.agg(F.sum("count")).scalar()
    lift = (col("together") / col("articles_a")) * (total_articles / col("articles_b"))
    return pairs.select(
        "term_a", "term_b", "together", "articles_a", "articles_b", lift.alias("lift")
    )


@job
def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist topic's daily share of distinct articles and the number of outlets covering it."""
    archive = Archive(spark, data_dir)
    search_terms = archive.table("search_terms").filter(col("topic").isNotNull())
    topics = search_terms.select(clean_term("term").alias("term"), "topic").filter(
        col("term") != ALL_DOCUMENTS_TERM
    )
    with_terms = Watchlist(search_terms).find(
        with_clean_text(archive.articles(*ARTICLE_FIELDS)), col("clean")
    )
    articles = get_latest_articles(
        with_terms,
        utc_day("published_at").alias("news_day"),
        col("source.name").alias("outlet"),
        "terms",
    )
    # The sentinel term has no topic, so each day's null-topic row holds that day's total article count.
    mentions = articles.filter(col("news_day").isNotNull()).select(
        "url",
        "news_day",
        "outlet",
        explode(array_append("terms", ALL_DOCUMENTS_TERM)).alias("term"),
    )
    coverage = (
        lookup(mentions, topics, "term", "left")
        .drop("term")
        .distinct()
        .groupBy("news_day", "topic")
        .agg(
            count("*").alias("article_count"), count_distinct("outlet").alias("outlets")
        )
    )
    day_share = col("article_count") / F.max("article_count").over(
        Window.partitionBy("news_day")
    )
    return coverage.withColumn("day_share", day_share).filter(col("topic").isNotNull())


def _clean_articles(archive: Archive) -> DataFrame:
    return with_clean_text(archive.articles())


def _postings(archive: Archive) -> DataFrame:
    return relevance.build_postings(_clean_articles(archive), archive.watchlist())
