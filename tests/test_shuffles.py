"""Tests for shuffle counts and partition sizes in the match processing jobs."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import make_match, make_stored_matches_df, values
from touchline.models.datasets import build_training_set
from touchline.operators import ordering
from touchline.operators.features import build_features
from touchline.operators.live_rank import compute_rank_terms
from touchline.operators.outcomes import aggregate_by_rank_gap
from touchline.operators.seasons import run_by_season_size
from touchline.operators.standings import (
    build_daily_tables,
    compute_match_standings,
    compute_running_totals,
)
from touchline.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    return [line for line in get_executed_plan(df).splitlines() if " Exchange " in line]


def find_post_shuffle_sort_inputs(df):
    """Return the plan line for the input of each Sort operator that runs after the last shuffle."""
    plan_lines = get_executed_plan(df).split(" Exchange ")[0].splitlines()
    return [child for parent, child in pairwise(plan_lines) if " Sort " in parent]


@pytest.fixture
def matches(spark, messy_dir):
    return read_table(spark, messy_dir, "stored_matches")


@pytest.fixture
def filed(monkeypatch):
    """Capture the DataFrames written with `partitionBy`."""
    written_dfs = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        written_dfs.append(writer._df)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return written_dfs


@pytest.mark.parametrize("count", [6_000, 24_000])
def test_partition_size_stays_bounded_as_season_count_grows(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1_000)
    df = spark.range(count).selectExpr(
        "string(id DIV 60) AS league", "string(id % 3) AS season"
    )
    partitioned_df = run_by_season_size(
        df, lambda seasons_df, _: seasons_df.withColumn("task", F.spark_partition_id())
    )
    partition_sizes = values(partitioned_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == count and max(partition_sizes) < 1_000


def test_large_training_set_is_numbered_in_balanced_partitions(
    spark, configure, monkeypatch
):
    configure(ordering.SLICE_ROWS_SETTING, 200)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 400)
    features_df = spark.range(0, 24_000, 1, 4).selectExpr(
        *(
            "id AS match_id",
            "'L' AS league",
            "'20-21' AS season",
            "'H' AS ftr",
            "'A' AS home_team",
        ),
        *(
            "date_add(DATE '2020-01-01', int(id DIV 10)) AS match_date",
            "string(NULL) AS kickoff_time",
        ),
    )

    numbered_pdf = (
        build_training_set(features_df, 3, [])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )

    assert numbered_pdf.sort_values("match_id")["input_no"].tolist() == list(
        range(1, 24_001)
    )
    assert numbered_pdf["task"].value_counts().max() < 2 * ordering.ROWS_PER_TASK


def test_large_group_with_few_time_steps_is_ranked_without_tree_level_shuffle(
    spark, configure
):
    configure(ordering.SLICE_ROWS_SETTING, 100)
    until = np.tile([1, 2, 3], 600)
    score = np.random.default_rng(5).permutation(1_800)
    states_df = spark.createDataFrame(
        pa.table(
            {"league": until > 0, "score": score, "since": until - 1, "until": until}
        )
    )

    terms_df = compute_rank_terms(states_df, ["league"], [], ["score"])

    assert not [shuffle for shuffle in find_shuffles(terms_df) if "level" in shuffle]
    ranks = values(
        terms_df.groupBy("score").agg(F.sum("rank").alias("rank")), "rank", by=["score"]
    )
    assert ranks == [
        1 + np.sum((score < score[n]) & (until == until[n])) for n in np.argsort(score)
    ]


def test_kickoff_snapshot_needs_no_extra_window_operator(spark):
    pre_epoch_matches = [
        make_match("A", "B", "1-0", at=kickoff, match_date=date(1969, 12, 31))
        for kickoff in (None, "00:00", "9:00", "15:00")
    ]
    matches_df = make_stored_matches_df(
        spark, make_match("A", "B", "1-0"), *pre_epoch_matches
    )
    kickoff_plan, day_plan = (
        get_executed_plan(compute_running_totals(matches_df, snapshot))
        for snapshot in ("kickoff", "day")
    )
    assert kickoff_plan.count(" Window ") == day_plan.count(" Window ")
    assert values(
        compute_match_standings(matches_df, "kickoff"), "home_games", by=["match_id"]
    ) == [4, 0, 0, 3, 2]


def test_rank_gap_aggregation_has_no_join(matches):
    assert "Join" not in get_executed_plan(aggregate_by_rank_gap(matches))


def test_features_are_built_and_written_without_reshuffling_by_match(
    configure, workspace, matches, filed
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert workspace.features.write(build_features(matches)).count() == matches.count()
    last_shuffle, *earlier_shuffles = find_shuffles(filed[-1])
    assert "rangepartitioning(season" in last_shuffle
    assert not [
        shuffle
        for shuffle in earlier_shuffles
        if "match_id" in shuffle or "away_team" in shuffle
    ]


def test_daily_tables_use_one_shuffle_and_no_join(matches):
    daily_tables_df = build_daily_tables(matches)
    assert len(find_shuffles(daily_tables_df)) == 1 and "Join" not in get_executed_plan(
        daily_tables_df
    )


def test_features_need_no_more_sorts_than_standings(matches):
    assert (
        len(find_post_shuffle_sort_inputs(build_features(matches)))
        == len(find_post_shuffle_sort_inputs(compute_match_standings(matches)))
        == 4
    )


@pytest.mark.parametrize("snapshot", ["day", "row"])
def test_rank_sweep_sorts_before_projecting_branch_columns(
    configure, matches, snapshot
):
    configure("spark.sql.debug.maxToStringFields", 200)
    sweep_input, *earlier_inputs = find_post_shuffle_sort_inputs(
        compute_match_standings(matches, snapshot)
    )
    assert (
        "branch#" in sweep_input
        and " AS _w" not in sweep_input
        and len(earlier_inputs) == 3
    )
