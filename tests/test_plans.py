"""Check that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.archives import append_table_file, awkward_tables, write_archive
from tests.support import rows
from tonewire import JOBS, Archive
from tonewire.plans.word_index import WordIndex


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory) -> str:
    """Create an archive with a file per core so that, like a large archive, it is read without repartitioning."""
    input_dir = write_archive(tmp_path_factory.mktemp("many_files"), **awkward_tables())
    for _ in range(spark.sparkContext.defaultParallelism):
        for table in ("tweets", "news_responses", "tweet_lines", "news_lines"):
            append_table_file(input_dir, table, [])
    return input_dir


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "tweet_bag_of_words",
        "conventional_sentiment",
        "negation_sentiment",
        "phrase_sentiment",
        "article_sentiment",
        "term_concordance",
    ],
)
def test_per_document_jobs_avoid_shuffles_and_python_udfs(
    spark, many_files, explain, name
):
    assert not re.search("Exchange|Python", explain(JOBS[name](spark, many_files)))


@pytest.mark.parametrize(
    "name",
    [
        "daily_sentiment_trend",
        "negative_spikes",
        "term_sentiment",
        "term_news_vs_tweets",
    ],
)
def test_jobs_avoid_cross_joins_and_single_partition_windows(
    spark, many_files, explain, name
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", explain(JOBS[name](spark, many_files))
    )


@pytest.mark.parametrize(
    "name", ["top_articles_per_term", "strongest_tweets", "trending_words"]
)
def test_rankings_apply_group_limit_before_shuffle(spark, many_files, explain, name):
    assert re.search(
        "WindowGroupLimit .* Partial", explain(JOBS[name](spark, many_files))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, many_files, explain):
    plan = explain(JOBS["linked_article_reactions"](spark, many_files), "formatted")
    assert "ReadSchema: struct<created_at:timestamp,text:string>" in plan
    assert "articles:array<struct<url:string,title:string>>>" in plan
    assert "StringContains(text,http)" in plan


def test_each_line_is_parsed_once(spark, many_files, explain):
    assert (
        explain(JOBS["validate_input_files"](spark, many_files)).count("from_json(")
        == 2
    )


def test_word_lookup_uses_partition_pruning(spark, many_files, explain, tmp_path):
    index = WordIndex(spark, str(tmp_path))
    index.build(Archive(spark, many_files).articles())
    plan = explain(index.read(["canada"]), "formatted")
    assert (
        re.search(r"PartitionFilters: .*initial#\d+ = c", plan)
        and "EqualTo(word,canada)" in plan
    )
    assert sorted(rows(index.read(["canada"]))) == sorted(
        row for row in rows(index.read()) if row[0] == "canada"
    )
