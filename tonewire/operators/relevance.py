"""Term relevance: postings, term frequency and inverse document frequency.

Documents are rows with normalized text in ``clean``. Terms match as substrings, including within a word, unless
``whole_words`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from tonewire.functions.arrays import bind, indices, slice_array
from tonewire.functions.scores import document_ratio, idf
from tonewire.functions.text import pad_words, occurrences, word_count
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import number_in_groups, top_per_group
from tonewire.operators.watchlist import Watchlist
from tonewire.sources.storage import checkpoint

# Sentinel term for the total document count. It is a substring of every text and never appears in a watchlist.
ALL_DOCUMENTS_TERM = ""


def match_terms(
    docs: DataFrame,
    watchlist: Watchlist,
    whole_words: bool = False,
    with_total: bool = False,
) -> DataFrame:
    """Return one row per document and matching ``term``.

    ``with_total`` adds an ``ALL_DOCUMENTS_TERM`` row for each document, so that a single pass over the corpus
    counts both the matches and the total number of documents.
    """
    matched = watchlist.find(docs, col("clean"), whole_words)
    terms = array_append("terms", ALL_DOCUMENTS_TERM) if with_total else col("terms")
    return matched.select(*docs.columns, explode(terms).alias("term"))


def term_frequency(whole_words: bool = False) -> Column:
    """Count the non-overlapping occurrences of ``term`` in ``clean``."""
    if whole_words:
        return occurrences(pad_words("clean"), pad_words("term"))
    return occurrences("clean", "term")


def build_postings(
    docs: DataFrame,
    watchlist: Watchlist,
    whole_words: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Return one row per document and matching ``term``, with ``frequency``, ``total_words`` and ``density``."""
    with_word_count = docs.withColumn("total_words", word_count("clean", exact))
    postings = match_terms(with_word_count, watchlist, whole_words).withColumn(
        "frequency", term_frequency(whole_words)
    )
    return postings.withColumn("density", try_divide("frequency", "total_words")).drop(
        "clean"
    )


def compute_term_statistics(
    docs: DataFrame,
    watchlist: Watchlist,
    *extra_aggs: Column,
    whole_words: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Compute statistics for every term in one pass over the documents; see ``describe_terms`` for the columns.

    ``extra_aggs`` are computed over each term's matching documents.
    """
    return compute_match_statistics(
        match_terms(docs, watchlist, whole_words, with_total=True),
        watchlist,
        *extra_aggs,
        exact=exact,
    )


def compute_match_statistics(
    matches: DataFrame, watchlist: Watchlist, *extra_aggs: Column, exact: bool = False
) -> DataFrame:
    """Compute term statistics from ``match_terms(..., with_total=True)``, ignoring terms outside the watchlist."""
    # Union in the watchlist entries without counting them, so that unmatched terms still get a row.
    combined = matches.unionByName(watchlist.entries, allowMissingColumns=True)
    counts = checkpoint(
        combined.groupBy("term").agg(
            F.min("term_pos").alias("term_pos"),
            count_if(isnull("term_pos")).alias("document_frequency"),
            *extra_aggs,
        )
    )
    return _with_idf(
        counts.filter(col("term_pos").isNotNull()), total_documents(counts), exact
    )


def total_documents(counts: DataFrame) -> Column:
    """Return the corpus size from per-term counts that include ``ALL_DOCUMENTS_TERM``."""
    total_row = counts.filter(col("term") == ALL_DOCUMENTS_TERM)
    return coalesce(total_row.select("document_frequency").scalar(), lit(0))


def document_frequency(matches: DataFrame) -> DataFrame:
    """Aggregate term-document pairs into ``(term, document_frequency)``."""
    return matches.groupBy("term").agg(count("*").alias("document_frequency"))


def describe_terms(
    counts: DataFrame, watchlist: Watchlist, corpus_size: Column, exact: bool = False
) -> DataFrame:
    """Return ``term_pos``, ``document_frequency``, ``total_documents``, ``ratio`` and ``idf`` for each term.

    Terms missing from ``counts`` get a frequency of 0 and a null ratio and IDF.
    """
    all_terms = (
        watchlist.terms().join(counts, "term", "left").fillna(0, ["document_frequency"])
    )
    return _with_idf(all_terms, corpus_size, exact)


def with_tf_idf(
    staged_postings: DataFrame, corpus_size: int, exact: bool = False
) -> DataFrame:
    """Add ``idf`` and ``tf_idf`` to the postings of a corpus of ``corpus_size`` documents."""
    idf_weight = idf(lit(corpus_size), col("document_frequency"), exact)
    idf_by_term = checkpoint(
        document_frequency(staged_postings).select("term", idf_weight.alias("idf"))
    )
    return lookup(staged_postings, idf_by_term, "term").withColumn(
        "tf_idf", col("density") * col("idf")
    )


def number_matches(
    staged_postings: DataFrame, key: Sequence[str], volume_rows: int = 1_000_000
) -> DataFrame:
    """Add ``article_number``, a 1-based row number per term, ordered by ``key``.

    A frequent term is split across tasks, each handling one chunk (``volume``) of about ``volume_rows`` postings.
    """
    return number_in_groups(staged_postings, "term", key, "article_number", volume_rows)


def nest_postings(
    numbered: DataFrame, statistics: DataFrame, page_size: int = 10_000
) -> DataFrame:
    """Collect the rows of ``number_matches`` into paginated ``postings`` arrays, joined to their term's statistics.

    A term with more than ``page_size`` postings spans several rows, ordered by ``page``, because a frequent term in
    a large corpus would not fit in one row. Each ``volume`` also starts a new page, so pages are built in the tasks
    that numbered them. An unmatched term gets one row with an empty array.
    """
    detail_cols = [
        column
        for column in numbered.columns
        if column not in ("term", "volume", "article_number")
    ]
    page = (expr(f"(article_number - 1) div {page_size}") + col("volume")).alias("page")
    sorted_postings = sort_array(collect_list(struct("article_number", *detail_cols)))
    pages = (
        numbered.groupBy("term", "volume", page)
        .agg(sorted_postings.alias("postings"))
        .drop("volume")
    )
    statistics = checkpoint(statistics)
    unmatched = statistics.filter("document_frequency = 0").withColumns(
        {"page": lit(0), "postings": array()}
    )
    nested = lookup(pages, statistics, "term").unionByName(unmatched)
    return nested.select("term", "page", *statistics.drop("term").columns, "postings")


def top_documents(
    matches: DataFrame, key: Sequence[str], k: int = 1, by: str = "density"
) -> DataFrame:
    """Return the ``k`` postings with the highest ``by`` value per term, breaking ties by ascending ``key``."""
    return top_per_group(matches, ["term"], [desc(by), *key], k)


def locate_terms(docs: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add ``mentions``: the ``(term, start, stop)`` spans where consecutive ``words`` match a term.

    Positions are 0-based, ``stop`` is exclusive, and spans may overlap.
    """

    def find_mentions(term: Column) -> Column:
        def find_spans(term_words: Column) -> Column:
            def is_match_start(word: Column, i: Column) -> Column:
                return (word == term_words[0]) & (
                    slice_array("words", i, i + size(term_words)) == term_words
                )

            return transform(
                indices("words", is_match_start),
                lambda i: struct(
                    term.alias("term"),
                    i.alias("start"),
                    (i + size(term_words)).alias("stop"),
                ),
            )

        return bind(split(term, " "), find_spans)

    matched = watchlist.find(docs, array_join("words", " "), whole_words=True)
    return matched.withColumn(
        "mentions", flatten(transform("terms", find_mentions))
    ).drop("terms")


def _with_idf(counts: DataFrame, corpus_size: Column, exact: bool) -> DataFrame:
    num_docs = col("total_documents")
    doc_freq = col("document_frequency")
    with_corpus_size = counts.withColumn("total_documents", corpus_size.cast("bigint"))
    return with_corpus_size.withColumns(
        {
            "ratio": document_ratio(num_docs, doc_freq, exact),
            "idf": idf(num_docs, doc_freq, exact),
        }
    )
