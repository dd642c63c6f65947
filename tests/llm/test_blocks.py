from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, rows
from tonewire.llm import blocks
from tonewire.llm.blocks import FAN_OUT, with_totals, with_values
from tonewire.settings import session_settings

NUM_BLOCKS = 23
RESULT_SCHEMA = "key bigint, answer bigint"


@pytest.fixture(params=[8192, 3], ids=["direct", "relayed"])
def fan_out(request, spark):
    with session_settings(spark, {FAN_OUT: str(request.param)}):
        yield request.param


@pytest.fixture
def keyed(spark):
    """Create skewed (block, key) rows. One hot key appears in every block and accounts for a third of the rows."""
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - (1 << 63) for _ in range(400)]
    records = [
        (i % NUM_BLOCKS, rng.choice(keys) if i % 3 else keys[0]) for i in range(1500)
    ]
    return spark.createDataFrame(records, "block bigint, key bigint")


def test_with_totals_sums_across_blocks_with_bounded_fan_out_and_fan_in(
    keyed, fan_out, monkeypatch
):
    def get_keys_and_weights(table):
        return table["key"].to_numpy().view(np.uint64), np.tile(
            [1, 1000], (len(table), 1)
        )

    def build_result(table, lookup_totals):
        return pa.table(
            {
                "key": table["key"],
                "answer": lookup_totals(get_keys_and_weights(table)[0])
                .reshape(-1, 2)
                .sum(axis=1),
            }
        )

    response_dfs = []
    original_answered = blocks._answered
    monkeypatch.setattr(
        blocks,
        "_answered",
        lambda *args: response_dfs.append(args[1]) or original_answered(*args),
    )
    keys = [key for _, key in rows(keyed)]
    actual = rows(
        with_totals(
            keyed, NUM_BLOCKS, get_keys_and_weights, build_result, RESULT_SCHEMA
        )
    )
    assert_same_rows(actual, [(key, 1001 * keys.count(key)) for key in keys])
    for response_df in response_dfs:
        sender_counts, range_counts = map(
            Counter, zip(*rows(response_df.select("sender", "range")))
        )
        assert max(sender_counts.values()) <= fan_out + 1
        assert (
            response_df is not response_dfs[0]
            or max(range_counts.values()) <= 2 * fan_out
        )


def test_with_values_looks_up_keys_and_defaults_to_zero(spark, keyed, fan_out):
    def get_keys(table):
        return table["key"].to_numpy().view(np.uint64)

    def build_result(table, lookup_values):
        return pa.table({"key": table["key"], "answer": lookup_values(get_keys(table))})

    keys = [key for _, key in rows(keyed)]
    values_by_key = {key: key // 7 for key in keys if key % 2}
    lookup_df = spark.createDataFrame(
        list(values_by_key.items()), "key bigint, value bigint"
    )
    actual = rows(
        with_values(keyed, NUM_BLOCKS, get_keys, lookup_df, build_result, RESULT_SCHEMA)
    )
    assert_same_rows(actual, [(key, values_by_key.get(key, 0)) for key in keys])
