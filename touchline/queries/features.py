"""Queries that build, update, export or profile the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.evaluation.sketches import feature_quantiles
from touchline.models import datasets
from touchline.operators.features import (
    CORRECTED_FEATURE_CONFIG,
    STANDARD_FEATURE_CONFIG,
    FeatureConfig,
    build_features,
)
from touchline.plans import features, store
from touchline.plans.workspace import Workspace
from touchline.queries.store import workspace_with_store
from touchline.schema import ALL_FEATURES, REDUCED_FEATURES
from touchline.sources.tables import read_table, ensure_min_partitions


def create_feature_workspace(
    spark: SparkSession, data_dir: str, rules: FeatureConfig = STANDARD_FEATURE_CONFIG
) -> Workspace:
    """Create a temporary workspace containing the feature table for the stored matches."""
    workspace = Workspace.scratch(spark)
    matches = read_table(spark, data_dir, "stored_matches")
    prior_ranks = read_table(spark, data_dir, "prior_ranks")
    workspace.features.write(build_features(matches, prior_ranks, rules))
    return workspace


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored result and fixture with its 34 pre-match features."""
    return create_feature_workspace(spark, data_dir).features.read()


def corrected_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with no data leakage between simultaneous matches and with the latest result included in form."""
    return create_feature_workspace(
        spark, data_dir, CORRECTED_FEATURE_CONFIG
    ).features.read()


def season_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from raw season files to per-league feature CSVs."""
    files = ensure_min_partitions(read_table(spark, data_dir, "season_files"))
    return features.files_to_features(
        Workspace.scratch(spark), files, read_table(spark, data_dir, "prior_ranks")
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feature table after a results refresh, rebuilding only the changed leagues."""
    workspace = workspace_with_store(spark, data_dir)
    prior_ranks = read_table(spark, data_dir, "prior_ranks")
    features.rebuild_features(workspace, prior_ranks)
    store.refresh_results(workspace, read_table(spark, data_dir, "result_downloads"))
    return features.update_features(workspace, prior_ranks)


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to one CSV directory per league, latest match first, and read it back."""
    return features.export_features(create_feature_workspace(spark, data_dir))


def season_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and class proportions for the train, validation and test splits, with and without draws."""
    return datasets.split_sizes(read_table(spark, data_dir, "stored_matches"))


def _build_training_set(
    spark: SparkSession, data_dir: str, ways: int, columns: Sequence[str]
) -> DataFrame:
    workspace = create_feature_workspace(spark, data_dir)
    table = workspace.table(f"training_sets/{ways}_way", folder="split")
    return table.write(
        datasets.build_training_set(workspace.features.read(), ways, columns)
    )


def three_way_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, time-ordered dataset for the home/draw/away model, with its 27 features."""
    return _build_training_set(spark, data_dir, 3, REDUCED_FEATURES)


def two_way_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, time-ordered dataset for the home/away model, with all 34 features and no draws."""
    return _build_training_set(spark, data_dir, 2, ALL_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each feature per season split, for drift detection."""
    features_with_split = build_feature_table(spark, data_dir).withColumn(
        "split", datasets.split_name()
    )
    return feature_quantiles(features_with_split, ["split"], ALL_FEATURES)
