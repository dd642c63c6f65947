"""Detect article revisions across repeated fetches and diff consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.word_diff import field_edits
from tonewire.operators.articles import ARTICLE_KEY, TEXT_FIELDS
from tonewire.operators.joins import lookup
from tonewire.operators.ordering import find_run_starts
from tonewire.sources.storage import scratch

_FETCH_ORDER = ("fetched_at", *ARTICLE_KEY)


@job
def article_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List article corrections as the words removed and added between consecutive versions.

    Returns one row per changed field of each version after the first, with the response it first appeared in.
    """
    versions = find_article_revisions(
        Archive(spark, data_dir).articles("url", *TEXT_FIELDS)
    )
    edits = field_edits(
        versions.select("url", "version_no", "response_no", "old", "new")
    )
    return edits.select(
        "url",
        "version_no",
        "field",
        "response_no",
        "words_removed",
        "words_added",
        "edits",
    )


def find_article_revisions(articles: DataFrame) -> DataFrame:
    """Return snapshots that differ from the previous one for their ``url``, with ``version_no``, ``old`` and ``new``.

    Snapshots are ordered by fetch time (nulls first), then by archive position. Reverting to an earlier text also
    counts as a new version. Most articles never change, so hashes are compared first and only the texts of changed
    articles are sorted.
    """
    texts = struct(*TEXT_FIELDS).alias("new")
    snapshots = articles.filter(col("url").isNotNull()).select(
        "url", *_FETCH_ORDER, texts
    )
    # xxhash64 skips nulls, so include a null flag for each field.
    digest = xxhash64("new", *(col("new")[field].isNull() for field in TEXT_FIELDS))
    digests = snapshots.select("url", digest.alias("digest")).groupBy("url")
    changed = (
        digests.agg((F.min("digest") < F.max("digest")).alias("changes"))
        .filter("changes")
        .select("url")
    )
    with scratch(articles.sparkSession) as persist:
        versions = find_run_starts(
            persist(lookup(snapshots, persist(changed), "url", "left_semi")),
            "url",
            _FETCH_ORDER,
            "new",
        )
    return versions.filter(col("run") > 1).withColumnsRenamed(
        {"run": "version_no", "previous": "old"}
    )
