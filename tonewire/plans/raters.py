"""Audit the human raters whose judgements are the ground truth for the sentiment labels.

The audit reruns whenever new judgements arrive, while the tweet polarity table is large and rarely changes.
Polarities are therefore written once, bucketed and sorted by tweet id, so audits can join them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.scores import polarity
from tonewire.operators.agreement import (
    get_unambiguous_judgements,
    count_votes,
    compute_rater_agreement,
)
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.sentiment import is_usable
from tonewire.operators.tweets import get_latest_scores
from tonewire.settings import session_settings, get_shuffle_partitions
from tonewire.sources.buckets import (
    SORTED_BUCKET_SCAN_CONF,
    get_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tonewire.sources.storage import resolve_output_dir, scratch

_POLARITIES_TABLE = "tweet_polarities"


@job
def rater_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report inter-rater agreement and each rater's disagreements with other raters and the stored polarities."""
    archive = Archive(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store_polarities(archive.tweets(), archive.lexicon(), output_path)
    return audit_raters(archive.table("tweet_labels"), output_path)


def store_polarities(
    raw_tweets: DataFrame, lexicon: Lexicon, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Overwrite ``tweet_polarities`` with the polarity of each tweet whose latest version is usable and has tokens."""
    scores = get_latest_scores(raw_tweets, lexicon, is_usable().alias("usable")).filter(
        "usable AND score IS NOT NULL"
    )
    polarities = scores.select("tweet_id", polarity(col("score")).alias("polarity"))
    return write_bucketed(
        polarities,
        output_dir,
        _POLARITIES_TABLE,
        "tweet_id",
        buckets or get_shuffle_partitions(scores.sparkSession),
    )


def audit_raters(labels: DataFrame, output_dir: str) -> DataFrame:
    """Compute rater agreement for ``(tweet_id, rater, label)`` rows and compare with the polarities in ``output_dir``.

    ``scored`` counts a rater's judgements of tweets that have a polarity, and ``score_mismatches`` counts those that
    differ from it. Rows are deduplicated, and conflicting labels from one rater for the same tweet are excluded.
    """
    count_conditions = {
        "scored": col("polarity").isNotNull(),
        "score_mismatches": col("polarity") != col("label"),
    }
    with session_settings(labels.sparkSession, SORTED_BUCKET_SCAN_CONF), scratch(
        labels.sparkSession
    ) as materialize:
        judgements = materialize(get_unambiguous_judgements(labels, "tweet_id"))
        return compute_rater_agreement(
            judgements,
            join_votes_with_polarities(judgements, output_dir),
            "tweet_id",
            **count_conditions,
        )


def join_votes_with_polarities(judgements: DataFrame, output_dir: str) -> DataFrame:
    """Write ``tweet_votes`` with the same bucketing as the polarities, then sort-merge join the two tables."""
    spark = judgements.sparkSession
    votes = count_votes(judgements, "tweet_id")
    bucketed_votes = write_bucketed(
        votes,
        output_dir,
        "tweet_votes",
        "tweet_id",
        get_bucket_count(spark, output_dir, _POLARITIES_TABLE),
    )
    return bucketed_votes.join(
        read_bucketed(spark, output_dir, _POLARITIES_TABLE).hint("merge"),
        "tweet_id",
        "left",
    )
