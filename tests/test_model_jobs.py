"""Tests for model studies and tuning jobs, using a feature table with a known signal."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest

from tests.builders import values
from tests.learnable import FAST_HYPERPARAMETERS, make_learnable_features
from touchline.evaluation import curves
from touchline.models.settings import DEFAULT_SPLITS, Recipe
from touchline.plans import studies, tuning
from touchline.schema import ALL_FEATURES, without


@pytest.fixture(scope="module")
def features(spark):
    return make_learnable_features(spark, 6_000)


@pytest.fixture
def workspace(workspace, features):
    workspace.features.write(features)
    return workspace


def test_study_writes_all_tables_and_reports_prior_log_loss(workspace, features):
    summary_df = studies.compare_variants(
        workspace, "study", studies.three_way_variants(FAST_HYPERPARAMETERS)[1:]
    )

    results = values(features.filter("ftr IN ('H', 'D', 'A')"), "season", "ftr")
    train_counts = Counter(ftr for season, ftr in results if season < "24-25")
    test_labels = [ftr for season, ftr in results if season in DEFAULT_SPLITS.test]
    prior_loss = -sum(
        math.log(train_counts[ftr] / train_counts.total()) for ftr in test_labels
    ) / len(test_labels)
    assert values(summary_df, "model", "n_features") == [("reduced", 27), ("tuned", 34)]
    for row in summary_df.collect():
        assert (row.n_train, row.n_test, row.prior_log_loss) == (
            train_counts.total(),
            len(test_labels),
            pytest.approx(prior_loss),
        )
        assert row.log_loss < prior_loss and row.avg_precision > row.prevalence
    expected_counts = {
        "probabilities": 2 * len(test_labels),
        "confusion_matrix": 18,
        "class_report": 10,
        "brier_by_class": 6,
    }
    expected_counts |= {"top_features": 31 + 24, "probability_histogram": 80}
    assert {
        name: workspace.table(f"studies/study/{name}").read().count()
        for name in expected_counts
    } == expected_counts
    for name in (
        "precision_recall_curve",
        "calibration_by_class",
        "calibration_pooled",
    ):
        assert not workspace.table(f"studies/study/{name}").read().isEmpty()


def test_holdout_rejects_overlapping_train_and_test_seasons(workspace):
    with pytest.raises(ValueError, match="seasons that it learns from"):
        studies.Holdout.run(
            workspace,
            "leaky",
            {
                Recipe("m", 3, FAST_HYPERPARAMETERS, seasons=("23-24", "24-25")): [
                    "24-25"
                ]
            },
        )


def test_ablating_predictive_feature_increases_loss(workspace):
    summary_df = studies.run_ablation(
        workspace,
        {"all": ALL_FEATURES, "blind": without(ALL_FEATURES, "ppg_diff")},
        FAST_HYPERPARAMETERS,
    )
    loss_changes = dict(values(summary_df, "model", "loss_change"))
    assert loss_changes["all"] == 0 and loss_changes["blind"] > 0.1


def test_walk_forward_backtest_trains_on_all_earlier_seasons(workspace):
    summary_df = studies.walk_forward(
        workspace,
        ["16-17", "17-18", "18-19", "19-20", "30-31"],
        "17-18",
        FAST_HYPERPARAMETERS,
    )
    first, second = summary_df.orderBy("model").collect()
    assert (first.model, second.model, second.n_train) == (
        "18-19",
        "19-20",
        first.n_train + first.n_test,
    )


def test_elimination_drops_a_weak_feature_at_each_step(workspace):
    steps = (
        studies.eliminate_features(workspace, drops=2, settings=FAST_HYPERPARAMETERS)
        .orderBy("step_no")
        .collect()
    )
    dropped_features = [step.weakest_feature for step in steps]
    assert [step.n_features for step in steps] == [34, 33, 32]
    assert len(set(dropped_features) - {"ppg_diff", "form_diff"}) == 3
    (best_step,) = [step for step in steps if step.is_best]
    assert best_step.valid_loss == min(step.valid_loss for step in steps)
    selected_features = values(
        workspace.table("studies/elimination/best_features").read(),
        "feature",
        by=["position"],
    )
    assert tuple(selected_features) == without(
        ALL_FEATURES, *dropped_features[: best_step.step_no]
    )


def test_early_stopping_saves_the_best_round(workspace):
    overfit_params = replace(
        FAST_HYPERPARAMETERS, n_estimators=60, learning_rate=0.8, gamma=0.0
    )
    loss_curve = (
        tuning.train_with_early_stopping(workspace, overfit_params, patience=5)
        .orderBy("round_no")
        .collect()
    )
    (best_round,) = [row for row in loss_curve if row.is_best]
    assert [row.round_no for row in loss_curve] == list(
        range(1, best_round.round_no + 6)
    )
    assert loss_curve[-1].train_loss < loss_curve[0].train_loss
    models_df = workspace.table("early_stopping/models").read()
    assert {max(rounds) for rounds in values(models_df, "round_no")} == {
        best_round.round_no
    }


def test_study_sorts_probabilities_once_for_pr_curve_and_average_precision(
    workspace, monkeypatch
):
    calls, original_points = [], curves._points
    monkeypatch.setattr(
        curves, "_points", lambda *args: calls.append(1) or original_points(*args)
    )

    summary_df = studies.compare_variants(
        workspace, "study", studies.two_way_variants(FAST_HYPERPARAMETERS)[1:]
    )

    scores = values(
        workspace.table("studies/study/probabilities").read(), "p_home", "ftr"
    )
    positive_scores = [p for p, ftr in scores if ftr == "H"]
    precisions = [
        sum(p >= threshold for p in positive_scores)
        / sum(p >= threshold for p, _ in scores)
        for threshold in positive_scores
    ]
    assert values(summary_df, "avg_precision") == [
        pytest.approx(sum(precisions) / len(positive_scores), abs=1e-12)
    ]
    assert len(calls) == 1
