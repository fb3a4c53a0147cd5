"""Labelled training sets and their season splits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.settings import DEFAULT_SPLITS, Recipe, Splits
from touchline.operators.ordering import GroupOrdering, get_max_rows_per_task
from touchline.schema import CLASSES, SEASON_KEY, require_columns, get_row_id_column

_INPUT_ORDER = ["match_date", "kickoff_time IS NULL", "kickoff_time", "home_team"]


def split_name(splits: Splits = DEFAULT_SPLITS) -> Column:
    """Map each row's season to its split: "train", "valid", "test" or "other"."""
    season = F.col("season")
    return (
        F.when(season.isin(*splits.train), "train")
        .when(season.isin(*splits.valid), "valid")
        .when(season.isin(*splits.test), "test")
        .otherwise("other")
    )


def is_eligible_example(
    num_classes: int, seasons: Sequence[str] | None = None
) -> Column:
    """Return a filter for rows with a target class, optionally limited to `seasons`. Two-way models exclude draws."""
    has_target_class = F.col("ftr").isin(*CLASSES[num_classes])
    return (
        has_target_class
        if seasons is None
        else has_target_class & F.col("season").isin(*seasons)
    )


def row_hash(features: DataFrame, seed: int = 42) -> Column:
    """Return a deterministic pseudorandom hash of each feature row's key and `seed`."""
    return F.expr(
        f"xxhash64({seed:d}L, league, season, bigint({get_row_id_column(features)})) AS row_hash"
    )


def validate_model_specs(features: DataFrame, specs: Sequence[Recipe]) -> None:
    """Raise if model names are duplicated or the feature table is missing a required column."""
    feature_cols = dict.fromkeys(name for spec in specs for name in spec.features)
    require_columns(
        features,
        [*SEASON_KEY, get_row_id_column(features), "ftr", *feature_cols],
        "the feature table",
    )
    if len({spec.name for spec in specs}) < len(specs):
        raise ValueError("recipes must have different names")


def label_examples(
    df: DataFrame, num_classes: int, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Filter to eligible examples and add `split` and `label`, the alphabetical index of the result."""
    label = F.expr(f"int(array_position(array{CLASSES[num_classes]}, ftr)) - 1")
    return df.filter(is_eligible_example(num_classes)).withColumns(
        {"split": split_name(splits), "label": label}
    )


def split_sizes(matches: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Compute match counts and class prevalence per split, with and without draws."""
    counts = (
        matches.filter(is_eligible_example(3))
        .groupBy(split_name(splits).alias("split"), "ftr")
        .count()
    )
    return (
        counts.selectExpr("*", "explode(IF(ftr = 'D', array(3), array(2, 3))) AS ways")
        .selectExpr(
            "ways",
            "split",
            "ftr AS outcome",
            "CASE ftr WHEN 'A' THEN 0 WHEN 'D' THEN 1 ELSE ways - 1 END AS label",
            "count AS n_matches",
            "sum(count) OVER (PARTITION BY ways, split) AS split_matches",
        )
        .selectExpr("*", "n_matches / split_matches AS prevalence")
    )


def build_training_set(
    features: DataFrame,
    num_classes: int,
    columns: Sequence[str],
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Return labelled feature rows with `input_no`, a chronological row number across all leagues.

    Rows are numbered within their calendar year and offset by the row counts of earlier years. Large inputs are
    range-partitioned by time, because hash partitioning a few large slices would cause heavy skew.
    """
    examples = label_examples(features, num_classes, splits).withColumn(
        "year", F.year("match_date")
    )
    year_counts = dict(sorted(examples.groupBy("year").count().collect()))
    year_offsets = ", ".join(
        f"{year}, {offset}L"
        for year, offset in zip(
            year_counts, accumulate(year_counts.values(), initial=0)
        )
    )
    bounded = max(year_counts.values(), default=0) <= get_max_rows_per_task(
        examples.sparkSession
    )
    key = (
        ["match_id"]
        if "match_id" in examples.columns
        else ["season", get_row_id_column(examples)]
    )
    ordering = GroupOrdering(
        examples,
        ["year"],
        [*_INPUT_ORDER, *key, "league"],
        bounded=bounded,
        in_ranges=not bounded,
    )
    input_no = (
        f"place + cast(map({year_offsets}) AS map<int, bigint>)[year] AS input_no"
    )
    numbered = ordering.number(examples, "place", "bigint")
    return numbered.selectExpr(*key, input_no, "league", "split", "label", *columns)
