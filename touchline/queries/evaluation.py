"""Queries over published forecasts and hyperparameter search logs.

Unless stated otherwise, each model is scored on its latest forecast for each played match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.evaluation import curves, metrics, scoring, sketches, trials
from touchline.functions.probabilities import rounded_percentages
from touchline.plans import published
from touchline.plans.workspace import Workspace
from touchline.schema import PROBABILITY_COLUMNS, SEASON_KEY
from touchline.sources.tables import read_table

_MODEL = ["model_name"]


def _read_forecasts_and_matches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "published_forecasts"), read_table(
        spark, data_dir, "stored_matches"
    )


def _grade_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_latest_forecasts(*_read_forecasts_and_matches(spark, data_dir))


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to match results and add the predicted class and loss."""
    return published.score_published_forecasts(
        Workspace.scratch(spark), *_read_forecasts_and_matches(spark, data_dir)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, Matthews correlation, log loss and Brier score for each model."""
    return metrics.compute_metrics(_grade_latest_forecasts(spark, data_dir), _MODEL)


def league_season_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a class-frequency baseline, per league and season."""
    metric_names = ["n", "accuracy", "log_loss", "no_skill_loss", "majority_share"]
    scorecard = metrics.compute_metrics(
        _grade_latest_forecasts(spark, data_dir), [*_MODEL, *SEASON_KEY], metric_names
    )
    return scorecard.select(*_MODEL, "ways", *SEASON_KEY, *metric_names)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_grade_latest_forecasts(spark, data_dir), _MODEL)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with macro and weighted averages."""
    return metrics.class_report(_grade_latest_forecasts(spark, data_dir), _MODEL)


def brier_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score separately for home wins, draws and away wins."""
    return metrics.brier_by_class(_grade_latest_forecasts(spark, data_dir), _MODEL)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the matches that both forecast."""
    return metrics.compare_model_pairs(_grade_latest_forecasts(spark, data_dir))


def forecasts_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's log loss with that of the average bookmaker odds, per season."""
    comparison = metrics.compare_to_market(
        metrics.with_market_loss(_grade_latest_forecasts(spark, data_dir)),
        [*_MODEL, "season"],
    )
    return comparison.select(
        *_MODEL, "ways", "season", "n", "log_loss", "market_log_loss"
    )


def forecast_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert three-way forecasts, including revisions, to one-decimal percentages that sum to 100."""
    forecasts = scoring.filter_valid_forecasts(
        read_table(spark, data_dir, "published_forecasts")
    ).filter("ways = 3")
    distinct_forecasts = forecasts.select(
        "forecast_id", "match_id", *_MODEL, *PROBABILITY_COLUMNS.values()
    ).distinct()
    return distinct_forecasts.withColumns(rounded_percentages()).drop(
        *PROBABILITY_COLUMNS.values()
    )


def forecast_display_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each model's latest forecast for each unplayed match as a display string."""
    return published.publish_display_lines(
        Workspace.scratch(spark), *_read_forecasts_and_matches(spark, data_dir)
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each distinct probability threshold, per model and class."""
    return curves.precision_recall_curve(
        _grade_latest_forecasts(spark, data_dir), _MODEL
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and its no-skill baseline, per model and class."""
    return curves.average_precision(_grade_latest_forecasts(spark, data_dir), _MODEL)


def calibration_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast probabilities with observed frequencies in ten equal-width bins, per model and class."""
    return curves.calibration_by_class(_grade_latest_forecasts(spark, data_dir), _MODEL)


def calibration_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each three-way model's calibration curve, pooled across classes."""
    return curves.calibration_pooled(_grade_latest_forecasts(spark, data_dir), _MODEL)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's probabilities in ten equal-width bins, per class and pooled."""
    return curves.probability_histogram(
        _grade_latest_forecasts(spark, data_dir), _MODEL
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision without sorting the probabilities."""
    return sketches.approx_average_precision(
        _grade_latest_forecasts(spark, data_dir), _MODEL
    )


def approx_probability_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability deciles over all of each model's forecasts, as edges for equal-frequency calibration bins."""
    return sketches.probability_deciles(
        read_table(spark, data_dir, "published_forecasts")
    )


def approx_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct match, team and league counts over all forecasts, per model and season."""
    return sketches.forecast_coverage(*_read_forecasts_and_matches(spark, data_dir))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its hyperparameters for each logged search."""
    return trials.best_trials(read_table(spark, data_dir, "search_trials"))


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running minimum loss by trial for each logged search."""
    return trials.loss_history(read_table(spark, data_dir, "search_trials"))


def search_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loss by hyperparameter and value for each logged search."""
    return trials.loss_by_value(read_table(spark, data_dir, "search_trials"))


def search_parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loss variance explained by each hyperparameter in each logged search."""
    return trials.parameter_importance(read_table(spark, data_dir, "search_trials"))
