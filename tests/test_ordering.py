"""Tests for sliced window operations against plain Python and for the rank sweep against brute-force counts."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from touchline.operators.live_rank import compute_rank_terms
from touchline.operators.ordering import SLICE_ROWS_SETTING, GroupOrdering


@pytest.mark.parametrize(
    "rows_per_task, descending", [(10_000, False), (40, True), (1, False)]
)
def test_slice_size_does_not_affect_window_results(
    spark, configure, rows_per_task, descending
):
    configure(SLICE_ROWS_SETTING, rows_per_task)
    rng = Random(1)
    records = [
        {
            "team": rng.choice("aaab") if n else "alone",
            "step": n,
            "value": rng.choice([None, None, n % 17]),
        }
        for n in range(400)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rng.sample(records, len(records))))
    ordering = GroupOrdering(df, ["team"], ["step"], descending=descending)
    assert ordering.is_cut == (rows_per_task < 400)

    def collect_actual(result_df):
        return values(
            result_df, "out", by=["team", F.desc("step") if descending else "step"]
        )

    def compute_expected(group_fn):
        ordered = records[::-1] if descending else records
        team_series = (
            [row["value"] for row in ordered if row["team"] == team]
            for team in ("a", "alone", "b")
        )
        return [item for series in team_series for item in group_fn(series)]

    def min_ignore_nulls(acc, value):
        return min((x for x in (acc, value) if x is not None), default=None)

    assert collect_actual(ordering.number(df, "out")) == compute_expected(
        lambda series: range(1, len(series) + 1)
    )
    assert collect_actual(
        ordering.running_sum(df, {"out": "value"}, up_to="previous")
    ) == compute_expected(
        lambda series: accumulate((value or 0 for value in series[:-1]), initial=0)
    )
    assert collect_actual(
        ordering.running_min(df, {"out": "value"})
    ) == compute_expected(lambda series: accumulate(series, min_ignore_nulls))
    assert collect_actual(
        ordering.carry_forward(df, {"out": "value"})
    ) == compute_expected(
        lambda series: accumulate(
            series, lambda last, value: last if value is None else value
        )
    )
    assert collect_actual(
        ordering.look_back(df, 3, {"out": "lag(value, 3) OVER ({window})"})
    ) == compute_expected(lambda series: ([None] * 3 + series)[:-3])


def test_skewed_group_is_split_across_partitions(spark, configure):
    configure(SLICE_ROWS_SETTING, 1_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 > 0, 0, id) AS league")
    numbered_df = (
        GroupOrdering(df, ["league"], ["id"])
        .number(df, "place")
        .filter("league = 0 AND place > 0")
    )
    partition_sizes = values(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 40_001
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize(
    "competitors, bounded", [(96, True), (97, True), (1_700, True), (1_700, False)]
)
def test_rank_terms_sum_to_rank_at_every_tree_depth(
    spark, configure, competitors, bounded
):
    configure(SLICE_ROWS_SETTING, 3_000)
    rng = np.random.default_rng(2)
    until = np.sort(rng.integers(0, 60, (competitors, 10)))
    until[:, -1] = 99
    since = np.column_stack([np.full(competitors, -1), until[:, :-1]]).ravel()
    until, score = until.ravel(), rng.permutation(until.size)
    states_df = spark.createDataFrame(
        pa.table(
            {"score": score, "since": pa.array(since, mask=since < 0), "until": until}
        )
    )

    terms_df = compute_rank_terms(
        states_df.withColumn("league", F.expr("score >= 0")),
        ["league"],
        [],
        ["score"],
        bounded,
    )

    ranks = values(
        terms_df.groupBy("score").agg(F.sum("rank").alias("rank")), "rank", by=["score"]
    )
    expected = [
        1 + np.sum((score < score[n]) & (since < until[n]) & (until[n] <= until))
        for n in np.argsort(score)
    ]
    assert ranks == expected
