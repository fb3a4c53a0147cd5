"""Tests for evaluation metrics on worked examples and for approximations against exact results."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import values
from touchline.evaluation import curves, metrics, sketches
from touchline.evaluation.scoring import score_forecasts, score_latest_forecasts
from touchline.plans.published import publish_display_lines, score_published_forecasts
from touchline.queries.catalog import get_all_queries
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table

MODEL_KEY = ["model_name"]


def two_way(spark, p_home, home_won):
    table = pa.table({"p_home": p_home, "ftr": np.where(home_won, "H", "A")})
    return materialize(spark.createDataFrame(table), "forecasts").selectExpr(
        "*", "'m' AS model_name", "double(NULL) AS p_draw", "1 - p_home AS p_away"
    )


@pytest.fixture(scope="module")
def published(spark, messy_dir):
    return read_table(spark, messy_dir, "published_forecasts"), read_table(
        spark, messy_dir, "stored_matches"
    )


def test_two_way_metrics_on_worked_example(spark):
    scored_df = score_forecasts(
        two_way(spark, [0.1, 0.4, 0.35, 0.8], [False, False, True, True])
    )
    actual = values(
        metrics.compute_metrics(scored_df, MODEL_KEY),
        "accuracy",
        "mcc",
        "log_loss",
        "brier",
    )
    assert actual == [pytest.approx((0.75, 0.577350, 0.472288, 0.158125), abs=1e-6)]
    assert values(curves.average_precision(scored_df, MODEL_KEY), "avg_precision") == [
        pytest.approx(5 / 6)
    ]


@pytest.mark.parametrize(
    "width, decimals, rarity", [(1, 15, 1), (1e-9, 15, 1), (1, 1, 1), (1, 15, 12)]
)
def test_approx_average_precision_is_within_tolerance_across_distributions(
    spark, width, decimals, rarity
):
    rng = np.random.default_rng(5)
    signal = rng.random(60_000)
    scored_df = score_forecasts(
        two_way(
            spark, (signal * width).round(decimals), rng.random(60_000) < signal**rarity
        )
    )
    exact = values(curves.average_precision(scored_df, MODEL_KEY), "avg_precision")
    assert values(
        sketches.approx_average_precision(scored_df, MODEL_KEY), "ap_estimate"
    ) == pytest.approx(exact, abs=0.002)


def test_approx_average_precision_is_exact_for_small_groups(published):
    scored_df = score_latest_forecasts(*published)
    group_cols = [*MODEL_KEY, "league", "season"]
    sort_cols = [*group_cols, "ways", "outcome"]
    exact = values(
        curves.average_precision(scored_df, group_cols),
        "n",
        "avg_precision",
        by=sort_cols,
    )
    estimated = values(
        sketches.approx_average_precision(scored_df, group_cols),
        "n",
        "ap_estimate",
        by=sort_cols,
    )
    assert np.allclose(estimated, exact) and min(value for _, value in exact) == 0


def assert_quantile(estimate, sample, quantile):
    assert estimate in sample
    assert np.sum(sample < estimate) <= (quantile + 0.002) * len(sample) + 1
    assert np.sum(sample <= estimate) >= (quantile - 0.002) * len(sample) - 1


def test_deciles_are_within_rank_tolerance_and_ignore_duplicates(spark):
    p_home = np.random.default_rng(6).beta(2, 5, 30_000)
    forecasts_df = two_way(spark, p_home, p_home > 0).selectExpr(
        "*", "xxhash64(p_home) AS forecast_id"
    )
    deciles = sketches.probability_deciles(
        forecasts_df.union(forecasts_df.where("p_home < 0.2"))
    ).collect()
    assert len(deciles) == 18
    for row in deciles:
        assert row.n == 30_000
        assert_quantile(
            row.estimate, p_home if row.outcome == "H" else 1 - p_home, row.decile / 10
        )


def test_feature_quantiles_are_within_rank_tolerance(spark):
    rng = np.random.default_rng(7)
    columns = {"split": rng.integers(0, 2, 30_000), "rank": rng.poisson(4, 30_000)}
    columns["rate"] = rng.normal(size=30_000)
    rows = sketches.feature_quantiles(
        spark.createDataFrame(pa.table(columns)), ["split"], ["rank", "rate"]
    ).collect()
    assert len(rows) == 20
    for row in rows:
        sample = columns[row.feature][columns["split"] == row.split]
        assert (row.n, row.least_value, row.greatest_value) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert_quantile(row.estimate, sample, row.pct / 100)


def count_sort_fallback_tasks(df):
    """Count tasks in the executed query `df` that fell back to sort-based aggregation due to too many sketches."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        metric = node.metrics().get("numTasksFallBacked")
        total += metric.get().value() if metric.isDefined() else 0
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total


def test_feature_quantiles_avoid_sort_fallback_on_large_table(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    feature_cols = [f"feature_{n:02d}" for n in range(34)]
    feature_exprs = (f"id + {n} AS {name}" for n, name in enumerate(feature_cols))
    df = spark.range(0, 60_000, 1, 4).selectExpr("id % 4 AS split", *feature_exprs)
    quantiles_df = sketches.feature_quantiles(
        df, ["split"], feature_cols, percents=[50]
    )

    medians = sorted(quantiles_df.collect())

    assert count_sort_fallback_tasks(quantiles_df) == 0
    assert [(row.split, row.feature) for row in medians] == [
        (split, name) for split in range(4) for name in feature_cols
    ]
    for row in medians:
        assert row.n == 15_000
        assert_quantile(
            row.estimate,
            np.arange(row.split, 60_000, 4) + feature_cols.index(row.feature),
            0.5,
        )


def test_forecast_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    matches_df = spark.range(200_000).selectExpr(
        "id AS match_id",
        "'s' AS season",
        "id % 50 AS league",
        "id DIV 200 AS home_team",
        "id DIV 100 AS away_team",
    )
    forecasts_df = matches_df.selectExpr("match_id", "'m' AS model_name")
    estimate_cols = ["approx_matches", "approx_teams", "approx_leagues"]
    baseline = values(
        sketches.forecast_coverage(forecasts_df, matches_df), *estimate_cols
    )
    assert baseline == [pytest.approx((200_000, 100_000, 50), rel=0.03)]
    duplicated_df = forecasts_df.where("match_id % 3 = 0").union(forecasts_df)
    assert (
        values(sketches.forecast_coverage(duplicated_df, matches_df), *estimate_cols)
        == baseline
    )


@pytest.mark.parametrize(
    "name, key, others, rule",
    [
        (
            "approx_average_precision",
            "model_name ways outcome",
            "n positives ap_estimate",
            "0 <= ap_estimate <= 1",
        ),
        (
            "approx_probability_deciles",
            "model_name ways outcome decile",
            "n estimate",
            "0 <= estimate <= 1",
        ),
        (
            "approx_feature_quantiles",
            "split feature pct",
            "n least_value greatest_value estimate",
            "least_value <= estimate <= greatest_value",
        ),
        (
            "approx_forecast_coverage",
            "model_name season",
            "forecast_rows approx_matches approx_teams approx_leagues",
            "1 <= approx_leagues <= approx_matches <= forecast_rows",
        ),
        (
            "search_parameter_importance",
            "study_id parameter_name",
            "trials explained_share importance place",
            "0 <= importance <= 1 <= place <= 9",
        ),
    ],
)
def test_approx_queries_have_expected_columns_unique_keys_and_valid_ranges(
    spark, messy_dir, name, key, others, rule
):
    result_pdf = get_all_queries()[name](spark, messy_dir).toArrow().to_pandas()
    assert list(result_pdf.columns) == f"{key} {others}".split()
    assert (
        len(result_pdf)
        and not result_pdf.duplicated(key.split()).any()
        and result_pdf.eval(rule).all()
    )


def test_unscorable_forecasts_are_quarantined(workspace, published):
    scored_df = score_published_forecasts(workspace, *published)
    quarantined_df = workspace.table("quarantine/forecasts").read()
    assert set(values(quarantined_df, "reason")) == {
        "unknown match",
        "unusable probabilities",
    }
    assert set(
        values(quarantined_df.where("reason = 'unknown match'"), "match_id")
    ) == {-1}
    assert scored_df.join(quarantined_df, "forecast_id").isEmpty()


def test_display_lines_are_written_as_text_partitioned_by_league(
    spark, workspace, published
):
    lines_df = publish_display_lines(workspace, *published)
    output_dir = workspace.path("exports/display_lines")
    written_df = spark.read.text(f"{output_dir}/competition=L1")
    assert (
        values(written_df, "value")
        == values(lines_df.where("league = 'L1'"), "display_line")
        != []
    )
