"""Approximate metrics from fixed-size sketches, for when an exact result would need a sort or a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation.scoring import (
    CLASS_ARRAY_SQL,
    explode_classes,
    class_probability_sql,
    filter_valid_forecasts,
)
from touchline.operators.ordering import count_below
from touchline.operators.skew import join_lookup
from touchline.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Number of bins in an approximate precision-recall curve, each holding an equal share of the positives.
RECALL_BINS = 2_048
# Distinct counts are exact up to 2 ** DISTINCT_SKETCH_BITS and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14
# Maximum number of values a task may have to sort while building its sketches.
MAX_SORTED_VALUES = 2_000_000
# A task that reaches this many sketches falls back to sort-based aggregation for its remaining input.
_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def _approx_quantiles_sql(column: str, fractions: Sequence[float]) -> str:
    return f"percentile_approx({column}, array({', '.join(f'{q}D' for q in fractions)}), {QUANTILE_ACCURACY})"


def approx_average_precision(
    graded: DataFrame, by: Sequence[str], bins: int = RECALL_BINS
) -> DataFrame:
    """Estimate average precision from counts in bins whose edges are quantiles of the positives' probabilities.

    Precision is exact at every edge, and tied values become edges, so ties add no error. Each bin
    covers about 1 / `bins` of the recall and is approximated by the precision at its midpoint.
    The error is O(ln(bins) / bins) regardless of the probability distribution.
    """
    curve_keys = [*by, "ways", "outcome"]
    class_probs = explode_classes(
        materialize(
            graded.select(*by, "ways", "ftr", "p_home", "p_draw", "p_away"), "graded"
        ),
        by,
    )
    fractions = f"array({', '.join(f'{n / bins}D' for n in range(bins + 1))})"
    quantiles = (
        f"percentile_approx(IF(hit = 1, probability, NULL), {fractions}, {8 * bins})"
    )
    edges = materialize(
        class_probs.groupBy(*curve_keys).agg(
            F.expr(f"array_distinct({quantiles}) AS edges")
        ),
        "edges",
    )
    binned = count_below(
        join_lookup(class_probs, edges, curve_keys),
        "edges",
        "probability",
        bins + 1,
        "below",
    )
    counts = binned.groupBy(
        *curve_keys,
        F.expr("2 * below + int(get(edges, below) <=> probability) AS band"),
    ).agg(F.expr("count(*) AS cases"), F.expr("sum(hit) AS true_cases"))
    # A curve has at most two rows per edge, which bounds the window partition size.
    window = f"OVER (PARTITION BY {', '.join(curve_keys)} ORDER BY band DESC)"
    true_positives, predicted_count = (
        f"sum({n}) {window} - IF(band % 2 = 0, ({n} - 1) / 2, 0)"
        for n in ("true_cases", "cases")
    )
    return (
        counts.selectExpr(
            "*", f"({true_positives}) / ({predicted_count}) AS precision_at"
        )
        .groupBy(*curve_keys)
        .agg(
            F.expr("sum(cases) AS n"),
            F.expr("sum(true_cases) AS positives"),
            F.expr(
                "coalesce(try_divide(sum(precision_at * true_cases), sum(true_cases)), 0D) AS ap_estimate"
            ),
        )
    )


def probability_deciles(forecasts: DataFrame) -> DataFrame:
    """The nine deciles of each model's usable probabilities per class, every revision counted once."""
    valid_df = filter_valid_forecasts(
        forecasts.select(
            "forecast_id", "model_name", "p_home", "p_draw", "p_away"
        ).distinct()
    )
    deciles = _approx_quantiles_sql(
        class_probability_sql("outcome"), [n / 10 for n in range(1, 10)]
    )
    return (
        valid_df.selectExpr("*", f"explode({CLASS_ARRAY_SQL}) AS outcome")
        .groupBy("model_name", "ways", "outcome")
        .agg(F.expr("count(*) AS n"), F.expr(f"{deciles} AS deciles"))
        .selectExpr("*", "posexplode(deciles) AS (position, estimate)")
        .selectExpr(
            "model_name", "ways", "outcome", "position + 1 AS decile", "n", "estimate"
        )
    )


def feature_quantiles(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of each feature per group, along with its exact count, minimum and maximum.

    `df` is scanned more than once. Large tables are processed in column batches to keep tasks below the sort-based
    aggregation fallback threshold. If the group count alone reaches it, tasks still sort, but one column at a time.
    """
    num_groups, num_rows = (
        df.groupBy(*by)
        .count()
        .selectExpr("count(*)", "coalesce(sum(count), 0)")
        .first()
    )
    batch_size = len(features)
    if num_rows * batch_size > MAX_SORTED_VALUES:
        batch_size = max(
            1,
            (int(df.sparkSession.conf.get(_SORT_FALLBACK_THRESHOLD_KEY)) - 1)
            // num_groups,
        )
    batches = (
        features[start : start + batch_size]
        for start in range(0, len(features), batch_size)
    )
    return reduce(
        DataFrame.unionByName,
        (_sketch_features(df, by, batch, percents) for batch in batches),
    )


def _sketch_features(
    df: DataFrame, by: Sequence[str], features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    return (
        df.selectExpr(*by, f"stack({len(features)}, {stack_args}) AS (feature, value)")
        .groupBy(*by, "feature")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) AS least_value"),
            F.expr("max(value) AS greatest_value"),
            F.expr(
                f"{_approx_quantiles_sql('value', [percent / 100 for percent in percents])} AS estimates"
            ),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select(*by, "feature", "pct", "n", "least_value", "greatest_value", "estimate")
    )


def forecast_coverage(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the number of distinct matches, teams and leagues that each model forecast per season."""

    def sketch_sql(*columns: str) -> str:
        return (
            f"theta_sketch_agg(xxhash64({', '.join(columns)}), {DISTINCT_SKETCH_BITS})"
        )

    teams = f"theta_union({sketch_sql('league', 'home_team')}, {sketch_sql('league', 'away_team')}, {DISTINCT_SKETCH_BITS})"
    sketches = {
        "approx_matches": sketch_sql("match_id"),
        "approx_teams": teams,
        "approx_leagues": sketch_sql("league"),
    }
    return (
        forecasts.join(matches, "match_id")
        .groupBy("model_name", "season")
        .agg(
            F.expr("count(*) AS forecast_rows"),
            *(
                F.expr(f"theta_sketch_estimate({sketch}) AS {name}")
                for name, sketch in sketches.items()
            ),
        )
    )
