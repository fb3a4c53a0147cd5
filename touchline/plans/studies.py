"""Model studies on held-out seasons. They read the workspace's feature table and publish under `studies/`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation import curves, metrics
from touchline.evaluation.scoring import score_forecasts
from touchline.functions.probabilities import clipped_log_loss
from touchline.models import mllib
from touchline.models.datasets import is_eligible_example
from touchline.models.prediction import predict
from touchline.models.settings import (
    BASELINE_HYPERPARAMETERS,
    DEFAULT_SPLITS,
    TUNED_THREE_WAY,
    TUNED_TWO_WAY,
    Recipe,
    Settings,
    Splits,
)
from touchline.models.training import feature_importances, fit_in_tasks
from touchline.operators.eve import eve_features
from touchline.plans.workspace import Workspace
from touchline.schema import (
    ALL_FEATURES,
    REDUCED_FEATURES,
    SEASON_KEY,
    per_side,
    get_row_id_column,
    without,
)
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.versioned import VersionedTable

# Importance reports leave out each model's weakest features: they list 31 of 34, or 24 of 27.
NUM_OMITTED_FEATURES = 3

ABLATIONS = {
    "all": ALL_FEATURES,
    "reduced": REDUCED_FEATURES,
    "no_yellows": without(REDUCED_FEATURES, *per_side("yellows")),
    "no_games": without(REDUCED_FEATURES, *per_side("games")),
    "no_recent": without(
        REDUCED_FEATURES, "form_diff", *per_side("l5_scored", "l5_conceded")
    ),
}


def three_way_variants(
    tuned: Settings = TUNED_THREE_WAY, splits: Splits = DEFAULT_SPLITS
) -> list[Recipe]:
    """The home/draw/away models to compare. They learn from the validation seasons too."""
    seasons = splits.train + splits.valid
    return [
        Recipe("baseline", 3, BASELINE_HYPERPARAMETERS, ALL_FEATURES, seasons),
        Recipe("tuned", 3, tuned, ALL_FEATURES, seasons),
        Recipe("reduced", 3, tuned, REDUCED_FEATURES, seasons),
    ]


def two_way_variants(
    tuned: Settings = TUNED_TWO_WAY, splits: Splits = DEFAULT_SPLITS
) -> list[Recipe]:
    """The home/away models to compare."""
    return [
        Recipe("baseline", 2, BASELINE_HYPERPARAMETERS, ALL_FEATURES, splits.train),
        Recipe("tuned", 2, tuned, ALL_FEATURES, splits.train),
    ]


def build_training_examples(
    features: DataFrame, recipes: Sequence[Recipe]
) -> DataFrame:
    """Each recipe's training rows, with its name as `model`."""
    names = F.array(
        *(
            F.when(is_eligible_example(recipe.ways, recipe.seasons), recipe.name)
            for recipe in recipes
        )
    )
    return features.withColumn("model", F.explode(names)).filter("model IS NOT NULL")


def _require_unseen_seasons(recipe: Recipe, seasons: Sequence[str]) -> None:
    if recipe.seasons is None or set(recipe.seasons) & set(seasons):
        raise ValueError(
            f"model {recipe.name} would be tested on seasons that it learns from"
        )


@dataclass(frozen=True)
class Holdout:
    """Saved models and their graded probabilities for seasons that they have not seen."""

    workspace: Workspace
    name: str
    recipes: Sequence[Recipe]

    @classmethod
    def run(
        cls,
        workspace: Workspace,
        name: str,
        test_seasons: Mapping[Recipe, Sequence[str]],
        learner: Literal["in_task", "mllib"] = "in_task",
    ) -> Holdout:
        """Fit and save the recipes with `learner`, then score each one's test seasons with the reloaded model."""
        for recipe, seasons in test_seasons.items():
            _require_unseen_seasons(recipe, seasons)
        holdout = cls(workspace, name, list(test_seasons))
        features = workspace.features.read()
        fit, score = {
            "in_task": (fit_in_tasks, predict),
            "mllib": (
                partial(mllib.fit_pipelines, folder=workspace.pipelines),
                mllib.predict,
            ),
        }[learner]
        models = holdout.table("models").write(fit(features, holdout.recipes))
        tests = build_training_examples(
            features,
            [
                replace(recipe, seasons=seasons)
                for recipe, seasons in test_seasons.items()
            ],
        )
        holdout.table("probabilities").write(
            score_forecasts(
                score(models, tests, [get_row_id_column(tests), *SEASON_KEY, "ftr"])
            )
        )
        return holdout

    def table(self, name: str) -> VersionedTable:
        """One of the study's tables."""
        return self.workspace.table(f"studies/{self.name}/{name}")

    def summary(self) -> DataFrame:
        """Each model's sizes and measures, beside the `prior_log_loss` of forecasting its training class shares."""
        counts = (
            build_training_examples(self.workspace.features.read(), self.recipes)
            .groupBy("model", "ftr")
            .count()
        )
        shares = counts.selectExpr(
            "model", "ftr", "count / sum(count) OVER (PARTITION BY model) AS share"
        )
        graded = self.table("probabilities").read()
        tested = (
            graded.groupBy("model", "ftr")
            .count()
            .join(shares, ["model", "ftr"], "left")
        )
        priors = tested.groupBy("model").agg(
            (
                F.sum(clipped_log_loss("coalesce(share, 0D)") * F.col("count"))
                / F.sum("count")
            ).alias("prior_log_loss")
        )
        models = self.table("models").read()
        measures = metrics.compute_metrics(
            graded, ["model"], [*metrics.SUMMARY_METRICS, "prevalence"]
        )
        return (
            models.selectExpr("model", "size(features) AS n_features", "n_train")
            .join(measures.withColumnRenamed("n", "n_test"), "model")
            .join(priors, "model")
        )


def top_features(models: DataFrame) -> DataFrame:
    """Each model's feature importances without its weakest few."""
    ranked = feature_importances(models).selectExpr(
        "*", "count(*) OVER (PARTITION BY model) AS features"
    )
    return ranked.filter(f"place <= features - {NUM_OMITTED_FEATURES}").drop("features")


def compare_variants(
    workspace: Workspace,
    name: str,
    variants: Sequence[Recipe],
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Test the variants, publish every evaluation table, and return their summary.

    `avg_precision` is that of the home win.
    """
    holdout = Holdout.run(workspace, name, dict.fromkeys(variants, splits.test))
    graded = holdout.table("probabilities").read()
    reports = [
        metrics.confusion_matrix,
        metrics.class_report,
        metrics.brier_by_class,
        curves.calibration_by_class,
        curves.probability_histogram,
    ]
    if any(variant.ways == 3 for variant in variants):
        reports.append(curves.calibration_pooled)

    def publish(report: Callable[[DataFrame, Sequence[str]], DataFrame]) -> None:
        holdout.table(report.__name__).write(report(graded, ["model"]))

    def publish_curves() -> None:
        curve = holdout.table("precision_recall_curve").write(
            curves.precision_recall_curve_with_gains(graded, ["model"])
        )
        holdout.table("average_precision").write(
            curves.average_precision_from_curve(curve, ["model"])
        )

    run_concurrently(
        workspace.spark,
        [publish_curves, *(partial(publish, report) for report in reports)],
    )
    holdout.table("top_features").write(top_features(holdout.table("models").read()))
    home_wins = (
        holdout.table("average_precision")
        .read()
        .filter("outcome = 'H'")
        .select("model", "avg_precision")
    )
    return holdout.table("summary").write(holdout.summary().join(home_wins, "model"))


def run_ablation(
    workspace: Workspace,
    feature_sets: Mapping[str, tuple[str, ...]] = ABLATIONS,
    settings: Settings = TUNED_THREE_WAY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Test the three-way model on each feature set. `loss_change` is against the first set."""
    recipes = [
        Recipe(name, 3, settings, kept, splits.train + splits.valid)
        for name, kept in feature_sets.items()
    ]
    holdout = Holdout.run(workspace, "ablation", dict.fromkeys(recipes, splits.test))
    summary = holdout.summary().withColumn(
        "full_loss", F.when(F.col("model") == recipes[0].name, F.col("log_loss"))
    )
    compared = summary.selectExpr(
        "*", "log_loss - max(full_loss) OVER (PARTITION BY ways) AS loss_change"
    )
    return holdout.table("summary").write(compared.drop("full_loss"))


def walk_forward(
    workspace: Workspace,
    seasons: Sequence[str],
    first_test: str,
    settings: Settings = TUNED_THREE_WAY,
) -> DataFrame:
    """Test each season from `first_test` on with a model, named after it, of the `seasons` listed before it."""
    tests = {
        Recipe(seasons[n], 3, settings, REDUCED_FEATURES, tuple(seasons[:n])): (
            seasons[n],
        )
        for n in range(seasons.index(first_test), len(seasons))
    }
    holdout = Holdout.run(workspace, "walk_forward", tests)
    return holdout.table("summary").write(holdout.summary())


def backtest_day_ahead(
    workspace: Workspace, recipe: Recipe, seasons: Sequence[str], odds: DataFrame
) -> DataFrame:
    """Forecast every result of `seasons` from what was known on its eve, with an MLlib model of earlier seasons.

    `odds` holds the mean odds by `match_id`. Publishes the forecasts with the model's and the market's
    loss, and the means of both per league and season.
    """
    _require_unseen_seasons(recipe, seasons)
    features = workspace.features.read()
    models = mllib.fit_pipelines(features, [recipe], workspace.pipelines)
    models = workspace.table("studies/replay/models").write(models)
    eves = eve_features(features.filter(F.col("season").isin(*seasons))).filter(
        is_eligible_example(recipe.ways)
    )
    scored = materialize(
        mllib.Pipelines.load(models).score(recipe.name, eves), "eve-scores"
    )
    priced = score_forecasts(scored).join(
        odds.select("match_id", "avg_h", "avg_d", "avg_a"), "match_id", "left"
    )
    forecasts = workspace.table("studies/replay/forecasts").write(
        metrics.with_market_loss(priced)
    )
    workspace.table("studies/replay/versus_market").write(
        metrics.compare_to_market(forecasts, SEASON_KEY)
    )
    return forecasts


def eliminate_features(
    workspace: Workspace,
    drops: int = 7,
    settings: Settings = TUNED_THREE_WAY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Refit the three-way model `drops` times, each time without the least important feature of the last fit.

    Returns one row per step and publishes the features of the step with the lowest validation loss.
    """
    features = workspace.features.read()
    saved = workspace.table("studies/elimination/models")
    recipes = [Recipe("0", 3, settings, ALL_FEATURES, splits.train)]
    models = saved.write(fit_in_tasks(features, recipes))
    for step_no in range(1, drops + 1):
        last = recipes[-1]
        weakest = _get_least_important_features(
            models.filter(F.col("model") == last.name)
        ).first()
        if weakest is None:
            break
        recipes.append(
            replace(
                last,
                name=str(step_no),
                features=without(last.features, weakest.weakest_feature),
            )
        )
        saved.append(fit_in_tasks(features, recipes[-1:]))
        models = saved.read()

    validation = build_training_examples(
        features, [replace(recipe, seasons=splits.valid) for recipe in recipes]
    )
    losses = metrics.compute_metrics(
        score_forecasts(predict(models, validation, ["ftr"])),
        ["model"],
        ["n", "log_loss"],
    )
    steps = losses.join(_get_least_important_features(models), "model").join(
        models, "model"
    )
    steps = workspace.table("studies/elimination/steps").write(
        steps.selectExpr(
            "int(model) AS step_no",
            "size(features) AS n_features",
            "n_train",
            "n AS n_valid",
            "weakest_feature",
            "weakest_importance",
            "log_loss AS valid_loss",
            "row_number() OVER (PARTITION BY ways ORDER BY log_loss, int(model) DESC) = 1 AS is_best",
            "features",
        )
    )
    best = steps.filter("is_best").selectExpr(
        "posexplode(features) AS (position, feature)"
    )
    workspace.table("studies/elimination/best_features").write(best)
    return steps.drop("features")


def _get_least_important_features(models: DataFrame) -> DataFrame:
    return (
        feature_importances(models)
        .groupBy("model")
        .agg(
            F.expr("max_by(feature, place) AS weakest_feature"),
            F.expr("min(importance) AS weakest_importance"),
        )
    )
