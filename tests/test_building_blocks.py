"""Tests for distributed joins, scans, quantiles and graph operators against single-node equivalents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import joins
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.scans import (
    MAX,
    SUM,
    with_running_aggregate,
    with_global_row_number,
)
from fleetgauge.sources.workspace import staged
from tests.support import make_df, get_plan_text, rows, session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, how):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 50 > 0, F.col("id") % 7
    )
    facts_df = spark.range(600, numPartitions=5).withColumn("key", join_key)
    lookup_rows = [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    lookup_df = staged(make_df(spark, lookup_rows, "key long, name string"))
    broadcast_df = joins.skew_safe_join(facts_df, lookup_df, "key", how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    salted_df = joins.skew_safe_join(facts_df, lookup_df, "key", how)
    assert "salt" in get_plan_text(salted_df) and "salt" not in get_plan_text(
        broadcast_df
    )
    assert salted_df.columns == broadcast_df.columns
    assert (
        rows(salted_df)
        == rows(broadcast_df)
        == rows(facts_df.join(lookup_df, "key", how), *salted_df.columns)
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(5)
    values = [rng.randint(-50, 50 + position) for position in range(300)]
    df = make_df(spark, enumerate(values), "place long, value long").repartition(4)
    block = F.floor(F.sqrt("place"))
    running_sum_df = with_running_aggregate(
        df, SUM, {"total": "value"}, ["place"], block
    )
    running_max_df = with_running_aggregate(
        df, MAX, {"before": "value"}, ["place"], block, include_own_row=False
    )
    assert [row[-1] for row in rows(running_sum_df)] == list(
        itertools.accumulate(values)
    )
    assert [row[-1] for row in rows(running_max_df)] == [
        None,
        *itertools.accumulate(values[:-1], max),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = rows(with_global_row_number(spark.range(5000), [F.desc("id")]))
    assert ranked == [(row_id, 5000 - row_id) for row_id in range(5000)]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 21, 100, 101)
    }
    df = make_df(
        spark, [(k, v) for k, values in groups.items() for v in values], "k int, v int"
    )
    fractions = {"lowest": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "highest": 1.0}
    for size, count, *quantiles in rows(
        compute_exact_quantiles(df, ["k"], "v", fractions)
    ):
        assert count == size
        assert quantiles == pytest.approx(
            np.quantile(groups[size], list(fractions.values()))
        )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    assert rows(connected_components(make_df(spark, edges, "a long, b long"))) == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in (*range(1001, 1200), 2000)),
        (5001, 5000),
    ]
