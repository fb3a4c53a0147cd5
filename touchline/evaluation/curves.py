"""Precision-recall curves, calibration tables and histograms of scored forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation.scoring import explode_classes
from touchline.functions.probabilities import equal_width_bin
from touchline.operators.ordering import GroupOrdering
from touchline.sources.scratch import materialize

BINS = 10


def _points(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each curve's distinct thresholds with their counts, descending cumulative counts and total `positives`."""
    curve_keys = [*by, "ways", "outcome"]
    threshold_counts = (
        explode_classes(graded, by)
        .groupBy(*curve_keys, F.expr("probability AS threshold"))
        .agg(F.expr("count(*) AS cases"), F.expr("sum(hit) AS true_cases"))
    )
    threshold_counts = materialize(threshold_counts, "thresholds")
    ordering = GroupOrdering(
        threshold_counts, curve_keys, ["threshold"], descending=True
    )
    points = ordering.running_sum(
        threshold_counts, {"point_no": "1", "flagged": "cases", "hits": "true_cases"}
    )
    return ordering.overall(
        points, {"positives": "sum(true_cases)"}, source=threshold_counts
    )


def precision_recall_curve(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall using each distinct probability as an inclusive decision threshold.

    Point 0 has no predicted positives, with precision 1 and recall 0.
    """
    return precision_recall_curve_with_gains(graded, by).drop("new_hits")


def precision_recall_curve_with_gains(
    graded: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute `precision_recall_curve` plus `new_hits`, the true positives gained since the previous point."""
    point_template = """struct({} AS point_no, {} AS threshold, {} AS flagged, {} AS hits, {} AS precision_at,
        {} AS recall_at, {} AS new_hits)"""
    recall = "coalesce(try_divide(hits, positives), 1D)"
    point = point_template.format(
        "point_no",
        "threshold",
        "flagged",
        "hits",
        "hits / flagged",
        recall,
        "true_cases",
    )
    start_point = point_template.format(
        "0L", "double(NULL)", "0L", "0L", "1D", "0D", "0L"
    )
    points_sql = (
        f"inline(IF(point_no = 1, array({start_point}, {point}), array({point})))"
    )
    return _points(graded, by).selectExpr(*by, "ways", "outcome", points_sql)


def average_precision(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average precision (precision weighted by recall increments) and its no-skill baseline, `prevalence`."""
    return average_precision_from_curve(
        precision_recall_curve_with_gains(graded, by), by
    )


def average_precision_from_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `average_precision` from the output of `precision_recall_curve_with_gains`, in any row order."""
    return curve.groupBy(*by, "ways", "outcome").agg(
        F.expr("max(flagged) AS n"),
        F.expr("max(hits) / max(flagged) AS prevalence"),
        F.expr(
            "coalesce(try_divide(sum(precision_at * new_hits), max(hits)), 0D) AS avg_precision"
        ),
    )


def _aggregate_calibration_bins(
    class_probs: DataFrame, key: Sequence[str], bins: int
) -> DataFrame:
    return class_probs.groupBy(
        *key, equal_width_bin("probability", bins, closed="right").alias("bin_no")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(hit) AS observed_rate"),
    )


def calibration_by_class(
    graded: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute the mean probability and observed rate per class and non-empty bin. Bins are right-closed."""
    return _aggregate_calibration_bins(
        explode_classes(graded, by), [*by, "ways", "outcome"], bins
    )


def calibration_pooled(
    graded: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute the calibration table for three-way forecasts, pooling all three classes."""
    return _aggregate_calibration_bins(
        explode_classes(graded.filter("ways = 3"), by), by, bins
    )


def probability_histogram(
    graded: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Count probabilities per class and bin, including empty bins and an "all" total for three-way forecasts.

    Bins are left-closed, unlike those in the calibration tables.
    """
    binned = explode_classes(graded, by).withColumn(
        "bin_no", equal_width_bin("probability", bins, closed="left")
    )
    counts = binned.groupBy(*by, "ways", "outcome", "bin_no").count()
    pooled = counts.withColumn(
        "outcome",
        F.expr("explode(IF(ways = 3, array(outcome, 'all'), array(outcome)))"),
    )
    bin_counts_sql = ", ".join(
        f"sum(IF(bin_no = {bin_no}, count, 0))" for bin_no in range(bins)
    )
    histograms = pooled.groupBy(*by, "ways", "outcome").agg(
        F.expr(f"array({bin_counts_sql}) AS bars")
    )
    return histograms.selectExpr(
        *by, "ways", "outcome", "posexplode(bars) AS (bin_no, n)"
    )
