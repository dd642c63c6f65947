"""Test inter-rater agreement and the bucketed tables used by the rater audit. All judgements are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from tests.archives import lexicon_rows, write_archive
from tests.support import NO_BROADCAST_CONF, assert_same_rows, rows
from tonewire import Archive
from tonewire.operators.agreement import (
    get_unambiguous_judgements,
    count_votes,
    compute_rater_agreement,
)
from tonewire.plans.raters import (
    audit_raters,
    rater_audit,
    store_polarities,
    join_votes_with_polarities,
)
from tonewire.settings import SHUFFLE_PARTITIONS, session_settings
from tonewire.sources.buckets import (
    SORTED_BUCKET_SCAN_CONF,
    read_bucketed,
    write_bucketed,
)


def reference_alpha(judgements):
    """Compute Krippendorff's alpha from the coincidence matrix using exact fractions."""
    labels_by_item = defaultdict(list)
    coincidences = Counter()
    marginals = Counter()
    for item, _, label in judgements:
        labels_by_item[item].append(label)
    for labels in labels_by_item.values():
        for left, right in permutations(labels, 2):
            coincidences[left == right] += Fraction(1, len(labels) - 1)
            marginals[left] += Fraction(1, len(labels) - 1)
    expected = sum(left * right for left, right in permutations(marginals.values(), 2))
    return (
        float(1 - (marginals.total() - 1) * coincidences[False] / expected)
        if expected
        else None
    )


def collect_rater_alphas(spark, judgements):
    df = spark.createDataFrame(judgements, "item int, rater string, label string")
    return sorted(
        rows(
            compute_rater_agreement(df, count_votes(df, "item"), "item")[
                "rater", "alpha", "alpha_without"
            ]
        )
    )


def test_rater_audit_matches_hand_computed_results(spark, tmp_path):
    label_names = {"P": "Positive", "N": "Negative", "-": None}
    encoded = "1aP 1aP 1bP 1cN 2aN 2bN 2cP 2cN 3aP 3b- 4dP".split()
    labels = [
        {"tweet_id": int(tweet_id), "rater": rater, "label": label_names[code]}
        for tweet_id, rater, code in encoded
    ]
    texts = [(1, "bad"), (1, "good"), (2, "good"), (3, "good"), (3, "x")]
    tweets = [
        {"row_no": n, "tweet_id": tweet_id, "text": text}
        for n, (tweet_id, text) in enumerate(texts)
    ]
    input_dir = write_archive(
        tmp_path,
        tweet_labels=labels,
        tweets=tweets,
        positive_lexicon=lexicon_rows(["good"]),
    )
    # Tweets 1 (P, P, N) and 2 (N, N) are pairable: alpha = 1 - (5 - 1) * 2 / (2 * 2 * 3).
    # Excluding rater a or b leaves only (P, N).
    expected = [
        ("a", 3, 3, 1, 2, 1, 1 / 3, 0.0),
        ("b", 2, 3, 1, 2, 1, 1 / 3, 0.0),
        ("c", 1, 2, 2, 1, 1, 1 / 3, 1.0),
        ("d", 1, 0, 0, 0, 0, 1 / 3, 1 / 3),
    ]
    assert_same_rows(rows(rater_audit(spark, input_dir)), expected)


def test_alphas_match_reference_exactly_regardless_of_partitioning(spark):
    rng = random.Random(0)
    raters = [f"r{i}" for i in range(30)]
    panels = [
        raters,
        *(rng.sample(raters[:9], rng.choice([1, 2, 2, 3, 4, 7])) for _ in range(60)),
    ]
    ratings = [
        (n, rater, rng.choice("xyz" + "xyz"[n % 3] * 4))
        for n, panel in enumerate(panels)
        for rater in panel
    ]
    actual = collect_rater_alphas(spark, ratings)
    assert_same_rows(
        actual,
        [
            (
                rater,
                reference_alpha(ratings),
                reference_alpha(row for row in ratings if row[1] != rater),
            )
            for rater in raters
        ],
    )
    with session_settings(spark, NO_BROADCAST_CONF | {SHUFFLE_PARTITIONS: "3"}):
        assert collect_rater_alphas(spark, ratings[::-1]) == actual


def test_alpha_is_null_with_fewer_than_two_distinct_labels(spark):
    ratings = [(1, "a", "x"), (1, "b", "x"), (1, "c", "y"), (2, "d", "z")]
    assert collect_rater_alphas(spark, ratings) == [
        ("a", 0.0, 0.0),
        ("b", 0.0, 0.0),
        ("c", 0.0, None),
        ("d", 0.0, 0.0),
    ]


def test_bucketed_votes_and_polarities_join_without_shuffle_or_sort(
    spark, awkward, tmp_path, capsys
):
    archive = Archive(spark, awkward)
    output_dir = f"{tmp_path}/it's here"
    polarities_df = store_polarities(
        archive.tweets(), archive.lexicon(), output_dir, buckets=5
    )
    new_session = spark.newSession()
    judgements_df = get_unambiguous_judgements(
        Archive(new_session, awkward).table("tweet_labels"), "tweet_id"
    )
    with session_settings(new_session, SORTED_BUCKET_SCAN_CONF):
        joined_df = join_votes_with_polarities(judgements_df, output_dir)
        joined_df.explain()
    plan = capsys.readouterr().out
    polarity_by_id = dict(rows(polarities_df))
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert_same_rows(
        rows(joined_df),
        [
            (*vote, polarity_by_id.get(vote[0]))
            for vote in rows(count_votes(judgements_df, "tweet_id"))
        ],
    )
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_bucketed_write_overwrites_and_missing_table_raises(spark, tmp_path):
    write_bucketed(spark.range(50), str(tmp_path), "numbers", "id", 7)
    write_bucketed(spark.range(3), str(tmp_path), "numbers", "id", 2)
    assert sorted(rows(read_bucketed(spark, str(tmp_path), "numbers"))) == [
        (0,),
        (1,),
        (2,),
    ]
    with pytest.raises(FileNotFoundError, match="tweet_polarities"):
        audit_raters(
            spark.createDataFrame([], "tweet_id bigint, rater string, label string"),
            str(tmp_path),
        )
