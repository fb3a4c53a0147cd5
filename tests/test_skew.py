"""Tests that skewed keys are spread across partitions, even with broadcast joins and AQE disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from touchline.operators.ordering import SLICE_ROWS_SETTING
from touchline.operators.skew import join_lookup


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SLICE_ROWS_SETTING, 50)
    league_expr = "IF(id % 2 = 0, 'big', string(id % 400)) AS league"
    return spark.range(6_000).selectExpr(league_expr, "'s' AS season", "id AS row_no")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_and_splits_skewed_key(rows, how):
    lookup_df = (
        rows.filter("league <> '1'")
        .groupBy("league")
        .agg(F.min("row_no").alias("first_row"))
    )
    joined = join_lookup(rows, lookup_df, ["league"], how)
    assert_same_rows(joined, rows.join(lookup_df, "league", how))
    assert max_partition_size(joined) < 1_500


def test_reading_updated_table_splits_skewed_season(workspace, rows):
    workspace.store.write(rows)
    workspace.store.replace(
        rows.filter("row_no = 1").select("league", "season"), rows.filter("row_no = 1")
    )
    assert max_partition_size(workspace.store.read()) < 1_500
    assert max_partition_size(workspace.store.read_keys(rows)) < 1_500
