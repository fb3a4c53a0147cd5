"""Queries that train models: forecasts, evaluation studies and hyperparameter searches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline.models.search import DEFAULT_TRIALS, THREE_WAY_SEARCH, TWO_WAY_SEARCH
from touchline.models.settings import (
    DEFAULT_SPLITS,
    THREE_WAY_SPEC,
    TUNABLE_HYPERPARAMETERS,
    TWO_WAY_SPEC,
    Recipe,
)
from touchline.models.training import fit_in_tasks
from touchline.plans import forecasting, rollover, studies, tuning
from touchline.plans.matchday import MatchdayInputs, run_matchday
from touchline.plans.workspace import Workspace
from touchline.queries.features import create_feature_workspace
from touchline.schema import (
    FIXTURE_COLUMNS,
    MATCH_KEY,
    PROBABILITY_COLUMNS,
    SEASON_KEY,
    per_side,
)
from touchline.sources.tables import read_table

CURRENT_SEASON = "26-27"
NEXT_SEASON = "27-28"

_HELD_OUT_THREE_WAY = replace(
    THREE_WAY_SPEC, seasons=DEFAULT_SPLITS.train + DEFAULT_SPLITS.valid
)
_PERCENTAGES = ["pct_home", "pct_draw", "pct_away"]
_MEASURES = ["prior_log_loss", "accuracy", "mcc", "log_loss", "brier"]


def forecast_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all results and predict three-way and two-way probabilities for every unplayed match."""
    workspace = create_feature_workspace(spark, data_dir)
    forecasting.train_forecasters(workspace)
    return forecasting.forecast_unplayed(workspace).select(
        "match_id",
        *MATCH_KEY,
        "p_home",
        "p_draw",
        "p_away",
        *_PERCENTAGES,
        "p2_home",
        "p2_away",
    )


def matchday_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh results, upsert fixtures, rebuild features, train the models and return the forecasts."""
    forecasts = run_matchday(
        Workspace.scratch(spark), MatchdayInputs.read(spark, data_dir), run_id="first"
    )
    feature_columns = per_side("rank", "points", "last_rank", "form")
    return forecasts.select(
        *SEASON_KEY,
        "row_no",
        *FIXTURE_COLUMNS,
        *feature_columns,
        *_PERCENTAGES,
        "p2_home",
    )


def retrain_for_new_season(
    spark: SparkSession, data_dir: str, new_season: str = NEXT_SEASON
) -> DataFrame:
    """Retrain both models with the best logged hyperparameters, evaluate on the two prior seasons, then forecast."""
    workspace = create_feature_workspace(spark, data_dir)
    trials = read_table(spark, data_dir, "search_trials")
    return rollover.retrain_for_season(workspace, new_season, trials).drop(*SEASON_KEY)


def replay_matchday_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead forecasts on the test seasons, returning the model and bookmaker loss per played match."""
    workspace = create_feature_workspace(spark, data_dir)
    odds = read_table(spark, data_dir, "stored_matches")
    columns = [
        *per_side("rank", "l5_scored", "form"),
        "ppg_diff",
        *PROBABILITY_COLUMNS.values(),
        "loss",
        "market_loss",
    ]
    forecasts = studies.backtest_day_ahead(
        workspace, _HELD_OUT_THREE_WAY, DEFAULT_SPLITS.test, odds
    )
    return forecasts.select("match_id", *SEASON_KEY, "match_date", "ftr", *columns)


def per_league_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per league and predict three-way probabilities for its unplayed matches."""
    return forecasting.forecast_per_league(
        create_feature_workspace(spark, data_dir)
    ).drop("season")


def halftime_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input for a half-time model: played matches with half-time scores and pre-match probabilities."""
    return forecasting.export_halftime_dataset(
        create_feature_workspace(spark, data_dir)
    )


def _compute_holdout_scores(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    workspace = create_feature_workspace(spark, data_dir)
    holdout = studies.Holdout.run(
        workspace, recipe.name, {recipe: DEFAULT_SPLITS.test}, learner="mllib"
    )
    scores = holdout.table("probabilities").read()
    return scores.select(
        "match_id", *SEASON_KEY, "ftr", "p_home", "p_draw", "p_away", "predicted"
    )


def three_way_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score played test-season matches with a saved and reloaded home/draw/away model trained on earlier seasons."""
    return _compute_holdout_scores(spark, data_dir, _HELD_OUT_THREE_WAY)


def two_way_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score played test-season matches, excluding draws, with a saved and reloaded home/away model."""
    return _compute_holdout_scores(
        spark, data_dir, replace(TWO_WAY_SPEC, seasons=DEFAULT_SPLITS.train)
    ).drop("p_draw")


def three_way_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline, tuned and reduced home/draw/away models on the test seasons."""
    workspace = create_feature_workspace(spark, data_dir)
    summary = studies.compare_variants(
        workspace, "three_way", studies.three_way_variants()
    )
    return summary.selectExpr(
        "model AS variant", "n_features", "n_train", "n_test", *_MEASURES
    )


def two_way_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and tuned home/away models on the test seasons."""
    summary = studies.compare_variants(
        create_feature_workspace(spark, data_dir), "two_way", studies.two_way_variants()
    )
    return summary.selectExpr(
        "model AS variant",
        "n_train",
        "n_test",
        "prevalence",
        *_MEASURES,
        "avg_precision",
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most important features for each of the five model variants."""
    workspace = create_feature_workspace(spark, data_dir)
    variants = [*studies.three_way_variants(), *studies.two_way_variants()]
    specs = [
        replace(variant, name=f"{variant.ways}/{variant.name}") for variant in variants
    ]
    models = workspace.table("studies/importances/models").write(
        fit_in_tasks(workspace.features.read(), specs)
    )
    name_exprs = [
        "int(split_part(model, '/', 1)) AS ways",
        "split_part(model, '/', 2) AS variant",
    ]
    return studies.top_features(models).selectExpr(
        *name_exprs, "place", "feature", "importance"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the holdout loss of the home/draw/away model with feature groups removed."""
    summary = studies.run_ablation(create_feature_workspace(spark, data_dir))
    return summary.selectExpr(
        "model AS variant",
        "n_features",
        "n_train",
        "n_test",
        "prior_log_loss",
        "accuracy",
        "log_loss",
        "loss_change",
    )


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select seven features to drop by repeatedly removing the least important one and refitting."""
    return studies.eliminate_features(create_feature_workspace(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining by scoring each recent season with a model trained on earlier seasons."""
    seasons = [
        *DEFAULT_SPLITS.train,
        *DEFAULT_SPLITS.valid,
        *DEFAULT_SPLITS.test,
        CURRENT_SEASON,
    ]
    summary = studies.walk_forward(
        create_feature_workspace(spark, data_dir), seasons, DEFAULT_SPLITS.valid[0]
    )
    return summary.selectExpr(
        "model AS test_season", "n_train", "n_test", *_MEASURES
    ).drop("mcc")


def tune_three_way(
    spark: SparkSession, data_dir: str, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Tune the home/draw/away model and return each trial's hyperparameters and validation log loss."""
    trial_log = tuning.tune(
        create_feature_workspace(spark, data_dir), THREE_WAY_SEARCH, trials
    )
    return trial_log.selectExpr(
        "trial_no",
        *TUNABLE_HYPERPARAMETERS,
        "n_train",
        "n_valid",
        "reported_loss AS valid_loss",
        "is_best",
    )


def tune_two_way(
    spark: SparkSession, data_dir: str, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Tune the home/away model with early stopping and return each trial's hyperparameters and validation log loss."""
    trial_log = tuning.tune(
        create_feature_workspace(spark, data_dir), TWO_WAY_SEARCH, trials
    )
    return trial_log.selectExpr(
        "trial_no",
        *TUNABLE_HYPERPARAMETERS,
        "n_train",
        "n_valid",
        "best_round",
        "reported_loss AS valid_loss",
        "is_best",
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home/away model's training and validation loss per round, until validation loss stops improving."""
    curve = tuning.train_with_early_stopping(create_feature_workspace(spark, data_dir))
    return curve.select(
        "round_no",
        "n_train",
        "n_valid",
        "train_loss",
        "valid_loss",
        "best_loss",
        "is_best",
    )
