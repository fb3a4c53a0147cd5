"""Hyperparameter search and early stopping on the validation seasons. The test seasons are never read."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation.metrics import compute_metrics
from touchline.evaluation.scoring import score_forecasts
from touchline.evaluation.trials import best_trials
from touchline.models.datasets import is_eligible_example
from touchline.models.prediction import for_models, losses_by_round, predict
from touchline.models.search import DEFAULT_TRIALS, PATIENCE, Search, stop_early
from touchline.models.settings import (
    BASELINE_HYPERPARAMETERS,
    DEFAULT_SPLITS,
    TUNABLE_HYPERPARAMETERS,
    TUNED_TWO_WAY,
    Recipe,
    Settings,
    Splits,
)
from touchline.models.training import TrainingSamples, first_rounds, fit_in_tasks
from touchline.plans.workspace import Workspace
from touchline.schema import ALL_FEATURES
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_empty_table

logger = logging.getLogger(__name__)

_SETTINGS_SCHEMA = ", ".join(
    f"{name} {'int' if isinstance(getattr(BASELINE_HYPERPARAMETERS, name), int) else 'double'}"
    for name in TUNABLE_HYPERPARAMETERS
)


def tune(
    workspace: Workspace,
    search: Search,
    num_trials: int = DEFAULT_TRIALS,
    splits: Splits = DEFAULT_SPLITS,
    trials_per_batch: int | None = None,
) -> DataFrame:
    """Run the first `num_trials` trials, write the trial log and best hyperparameters, and return the log.

    Trials run in parallel in batches (about eight trials per core by default), and each completed batch is
    appended to the log. Reruns skip trials that are already logged; changing the search space, seasons or
    features starts a new log. The log has the schema expected by `touchline.evaluation.trials`.
    """
    log_table = workspace.table(f"searches/{search.name}/trials")
    search_metadata = {
        "search": repr((search, splits)),
        "feature_commits": str(workspace.features.commits()),
    }
    completed_trials = set()
    if log_table.has_marks(search_metadata):
        completed_trials = {
            row.trial_no for row in log_table.read().select("trial_no").collect()
        }
    early_stopping_kwargs = (
        {}
        if search.patience is None
        else {"watched": splits.valid, "patience": search.patience}
    )
    pending_specs = [
        Recipe(
            str(trial_no),
            search.ways,
            search.settings(trial_no),
            ALL_FEATURES,
            splits.train,
            **early_stopping_kwargs,
        )
        for trial_no in range(num_trials)
        if trial_no not in completed_trials
    ]
    features = workspace.features.read()
    samples = TrainingSamples(features, pending_specs) if pending_specs else None
    batch_size = trials_per_batch or _get_balanced_batch_size(
        len(pending_specs), 8 * workspace.spark.sparkContext.defaultParallelism
    )
    for start in range(0, len(pending_specs), batch_size):
        batch = pending_specs[start : start + batch_size]
        logger.info(
            "search %s: trials %s", search.name, ", ".join(spec.name for spec in batch)
        )
        models = materialize(samples.fit(batch), "trial-models")
        write_log = (
            log_table.append
            if log_table.has_marks(search_metadata)
            else log_table.write
        )
        write_log(
            _evaluate_trials(models, features, search, batch, splits), search_metadata
        )

    logged_trials = log_table.read().filter(F.col("trial_no") < num_trials)
    best_trial = workspace.table(f"searches/{search.name}/best").write(
        best_trials(logged_trials)
    )
    return logged_trials.join(
        best_trial.selectExpr("trial_no", "true AS is_best"), "trial_no", "left"
    ).fillna(False, ["is_best"])


def _get_balanced_batch_size(num_trials: int, target_size: int) -> int:
    """Return a batch size near `target_size`, avoiding a small final batch that would leave most cores idle."""
    return max(1, math.ceil(num_trials / max(1, round(num_trials / target_size))))


def read_trial_logs(workspace: Workspace, searches: Sequence[Search]) -> DataFrame:
    """Return the union of the trial logs written by `tune` for the given searches."""
    trials = create_empty_table(workspace.spark, "search_trials")
    for log_table in (
        workspace.table(f"searches/{search.name}/trials") for search in searches
    ):
        if log_table.exists():
            trials = trials.unionByName(log_table.read(), allowMissingColumns=True)
    return trials


def load_best_settings(workspace: Workspace, search: Search) -> Settings:
    """Load the hyperparameters of the best trial written by `tune`, for use in a `Recipe`."""
    best_trial = (
        workspace.table(f"searches/{search.name}/best")
        .read()
        .select(*TUNABLE_HYPERPARAMETERS)
        .first()
    )
    if best_trial is None:
        raise ValueError(f"search {search.name} has no finished trial")
    return Settings(seed=search.seed, **best_trial.asDict())


def _evaluate_trials(
    models: DataFrame,
    features: DataFrame,
    search: Search,
    specs: Sequence[Recipe],
    splits: Splits,
) -> DataFrame:
    validation_set = for_models(
        features.filter(is_eligible_example(search.ways, splits.valid)),
        *(spec.name for spec in specs),
    )
    if search.patience is None:
        losses = compute_metrics(
            score_forecasts(predict(models, validation_set, ["ftr"])),
            ["model"],
            ["n", "log_loss"],
        )
        losses = losses.selectExpr(
            "model", "n", "int(NULL) AS round_no", "log_loss AS valid_loss"
        )
    else:
        loss_curves = losses_by_round(models, validation_set).withColumnRenamed(
            "log_loss", "valid_loss"
        )
        losses = stop_early(loss_curves, search.patience).filter("is_best")
    models_with_params = models.withColumn(
        "tried", F.from_json("settings", _SETTINGS_SCHEMA)
    )
    return (
        models_with_params.select("model", "n_train", "tried")
        .join(losses, "model")
        .selectExpr(
            f"{search.seed:d}L AS study_id",
            "bigint(model) AS trial_id",
            "int(model) AS trial_no",
            f"{search.ways:d} AS ways",
            "'COMPLETE' AS trial_state",
            "tried.*",
            "n_train",
            "n AS n_valid",
            "round_no AS best_round",
            "valid_loss AS reported_loss",
        )
    )


def train_with_early_stopping(
    workspace: Workspace,
    hyperparameters: Settings = TUNED_TWO_WAY,
    patience: int = PATIENCE,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Train and save the two-way model with early stopping, and return its loss for each round trained.

    Boosting stops `patience` rounds after the best round. The saved model is truncated to the best round.
    """
    features = workspace.features.read()
    spec = Recipe(
        "two_way",
        2,
        hyperparameters,
        ALL_FEATURES,
        splits.train,
        splits.valid,
        patience,
    )
    models = materialize(fit_in_tasks(features, [spec]), "models")
    train_losses, valid_losses = (
        losses_by_round(
            models,
            for_models(features.filter(is_eligible_example(2, seasons)), spec.name),
        ).selectExpr(
            "model", "round_no", f"n AS n_{split}", f"log_loss AS {split}_loss"
        )
        for split, seasons in (("train", splits.train), ("valid", splits.valid))
    )
    losses = train_losses.join(valid_losses, ["model", "round_no"])
    loss_curve = workspace.table("early_stopping/curve").write(
        stop_early(losses, patience)
    )
    best_round = loss_curve.filter("is_best").selectExpr(
        "model", "round_no AS last_round"
    )
    workspace.table("early_stopping/models").write(first_rounds(models, best_round))
    return loss_curve
