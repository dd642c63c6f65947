"""Check that query results are unchanged when shuffle files are lost mid-job, as happens on executor failure."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.corpora import SMALL_BLOCK_CONF
from tests.support import assert_same_rows, data_dir, rows
from tonewire.llm import queries
from tonewire.llm.blocks import FAN_OUT
from tonewire.settings import session_settings


def lose_shuffle_files(spark, finished: threading.Event) -> int:
    """Unregister all shuffle outputs once during every third Spark job and return the number of jobs affected."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    while not finished.wait(0.02):
        if (
            target_job_ids := {
                job_id
                for job_id in status_tracker.getActiveJobsIds()
                if job_id % 3 == 0
            }
            - affected_job_ids
        ):
            map_output_tracker.removeOutputsOnExecutor("driver")
            affected_job_ids |= target_job_ids
    return len(affected_job_ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.formatted_chats,
        queries.archived_pages,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.leading_collocations,
        queries.mixed_sources,
    ],
)
def test_results_are_unchanged_by_shuffle_file_loss_and_low_fan_out(spark, query):
    finished = threading.Event()
    expected = rows(query(spark, data_dir("sf0.001")))
    with session_settings(
        spark, {**SMALL_BLOCK_CONF, FAN_OUT: "8"}
    ), ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(lose_shuffle_files, spark, finished)
        try:
            actual = rows(query(spark, data_dir("sf0.001")))
        finally:
            finished.set()
    assert loss_count_future.result() > 0 and expected
    assert_same_rows(actual, expected)
