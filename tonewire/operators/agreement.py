"""Inter-rater agreement: Krippendorff's alpha for nominal labels, overall and leave-one-rater-out.

Alpha is one minus the ratio of observed to expected disagreement. Both are computed from sums over judgements, as is
the effect of removing a rater. Aggregating in two stages, by item and then by rater, therefore gives every
leave-one-out alpha at once. Judgements are never self-joined, and the sums are exact decimals, so the result does
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tonewire.operators.joins import lookup
from tonewire.sources.storage import scratch, stage

_SHARE = "decimal(28, 18)"
_COUNT = "decimal(18, 0)"


def get_unambiguous_judgements(labels: DataFrame, item_col: str) -> DataFrame:
    """Return one ``(item_col, rater, label)`` row per rater who gave an item exactly one label, ignoring nulls."""
    grouped = labels.dropna(subset=[item_col, "rater", "label"]).groupBy(
        item_col, "rater"
    )
    label_bounds = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("last")
    )
    return label_bounds.filter(col("label") == col("last")).drop("last")


def count_votes(judgements: DataFrame, item_col: str) -> DataFrame:
    """Return ``(item_col, label, votes)``, with one row per item and label regardless of the number of raters."""
    return judgements.groupBy(item_col, "label").agg(count("*").alias("votes"))


def compute_rater_agreement(
    judgements: DataFrame, votes: DataFrame, item_col: str, **conditions: Column
) -> DataFrame:
    """Return ``(rater, judgements, peer_pairs, peer_mismatches, *conditions, alpha, alpha_without)`` for each rater.

    ``votes`` is ``count_votes`` applied to ``get_unambiguous_judgements``, and may have extra columns. Each of
    ``conditions`` is a predicate on its columns, used to count the rater's matching judgements. A peer pair is one of
    the rater's judgements paired with another rater's judgement of the same item. An alpha is null if the items with
    two or more judgements have fewer than two distinct labels between them.
    """
    n_raters = col("raters")
    counts = {
        "judgements": lit(1),
        "peer_pairs": n_raters - 1,
        "peer_mismatches": n_raters - col("votes"),
    }
    counts |= {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    terms = counts | {
        "pairable": (n_raters > 1).cast("int"),
        "observed": col("observed"),
        "relief": col("relief"),
    }
    join_key = struct(item_col, "label")
    with scratch(judgements.sparkSession) as persist:
        by_item = persist(
            _with_disagreement_terms(votes, item_col).withColumn("vote", join_key)
        )
        joined = lookup(
            judgements.select("rater", join_key.alias("vote")), by_item, "vote"
        )
        sums = persist(
            joined.groupBy("rater", "label", "partner").agg(
                *(F.sum(t).alias(n) for n, t in terms.items())
            )
        )

        marginals = persist(
            sums.groupBy("label").agg(F.sum("pairable").cast(_COUNT).alias("margin"))
        )
        total, sum_sq = (
            marginals.agg(F.sum(term)).scalar()
            for term in (col("margin"), expr("margin * margin"))
        )
        observed = sums.agg(F.sum("observed")).scalar()
        by_rater = sums.groupBy("rater").agg(
            *(F.sum(name).alias(name) for name in (*counts, "relief"))
        )
        leave_one_out = (
            observed - col("relief"),
            total - col("lost_values"),
            sum_sq - col("lost_squares"),
        )
        alphas = _krippendorff_alpha(observed, total, sum_sq).alias(
            "alpha"
        ), _krippendorff_alpha(*leave_one_out).alias("alpha_without")
        return stage(
            by_rater.join(
                _compute_marginal_decrements(sums, marginals), "rater"
            ).select("rater", *counts, *alphas)
        )


def _with_disagreement_terms(votes: DataFrame, item_col: str) -> DataFrame:
    """Add one judgement's contribution to ``observed`` disagreement, and ``relief``, the decrease if it is removed.

    For items with exactly two judgements, ``partner`` is the label of the other one, which would become unpairable.
    """
    item_window = Window.partitionBy(item_col)
    label_votes = col("votes")
    n_raters = col("raters")
    min_label = F.min("label").over(item_window)
    max_label = F.max("label").over(item_window)
    with_totals = votes.withColumns(
        {
            "raters": F.sum(label_votes).over(item_window),
            "matching": F.sum(label_votes.cast(_COUNT) * label_votes).over(item_window),
            "partner": when(col("label") == min_label, max_label).otherwise(min_label),
        }
    )
    mismatches = (n_raters.cast(_COUNT) * n_raters - col("matching")).cast("double")
    disagreement = when(n_raters > 1, mismatches / (n_raters - 1)).otherwise(0.0)
    leave_one_out = when(
        n_raters > 2, (mismatches - 2 * (n_raters - label_votes)) / (n_raters - 2)
    ).otherwise(0.0)
    return with_totals.withColumns(
        {
            "observed": (
                (n_raters - label_votes) / greatest(n_raters - 1, lit(1))
            ).cast(_SHARE),
            "relief": (disagreement - leave_one_out).cast(_SHARE),
            "partner": when(n_raters == 2, col("partner")),
        }
    ).drop("matching")


def _compute_marginal_decrements(sums: DataFrame, marginals: DataFrame) -> DataFrame:
    """Compute how much removing each rater reduces the pairable judgement count and the sum of squared marginals."""
    removed = sums.select(
        "rater",
        explode(array_compact(array("label", "partner"))).alias("label"),
        "pairable",
    )
    by_label = removed.groupBy("rater", "label").agg(
        F.sum("pairable").cast(_COUNT).alias("lost")
    )
    decrements = F.sum("lost").alias("lost_values"), F.sum(
        expr("lost * (2 * margin - lost)")
    ).alias("lost_squares")
    return lookup(by_label, marginals, "label").groupBy("rater").agg(*decrements)


def _krippendorff_alpha(observed: Column, total: Column, sum_sq: Column) -> Column:
    expected = total.cast(_COUNT) * total.cast(_COUNT) - sum_sq
    return 1 - try_divide(
        (total - 1).cast("double") * observed.cast("double"), expected.cast("double")
    )
