"""Column names, keys and feature lists shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

SIDES = ("home", "away")

SEASON_KEY = ["league", "season"]
# Tables are partitioned by season and clustered by league within each partition.
STORAGE_SORT_ORDER = ["season", "league"]
TEAM_KEY = [*SEASON_KEY, "team"]
# Identifies a stored row. `match_id` only has to be unique, and increase in file order, within its season.
ROW_KEY = [*SEASON_KEY, "match_id"]
# Natural key of a match. Several stored rows may share it.
MATCH_KEY = [*SEASON_KEY, "match_date", "home_team", "away_team"]

FIXTURE_COLUMNS = ["match_date", "kickoff_time", "home_team", "away_team"]
RESULT_COLUMNS = ["fthg", "ftag", "ftr", "hthg", "htag", "htr", "hy", "ay", "hr", "ar"]
MATCH_COLUMNS = [*FIXTURE_COLUMNS, *RESULT_COLUMNS]
# Data types of the statistics and bookmaker odds columns. They are stored but not used in features or comparisons.
EXTRA_COLUMNS = {
    **dict.fromkeys(
        ["home_shots", "away_shots", "hst", "ast", "hf", "af", "hc", "ac"], "int"
    ),
    **dict.fromkeys(
        ["hxg", "axg", "avg_h", "avg_d", "avg_a", "max_h", "max_d", "max_a"], "double"
    ),
}
STORE_COLUMNS = [*SEASON_KEY, "row_no", *MATCH_COLUMNS, *EXTRA_COLUMNS, "origin"]


def per_side(*names: str) -> list[str]:
    """Return the home and away column names for each base name, in pairs."""
    return [f"{side}_{name}" for name in names for side in SIDES]


STANDING_VALUES = ("rank", "points", "wins", "gd", "games", "yellows", "reds")
FORM_VALUES = ("l5_scored", "l5_conceded", "form")
STANDING_COLUMNS = per_side(*STANDING_VALUES)
FORM_COLUMNS = [f"{side}_{name}" for side in SIDES for name in FORM_VALUES]
RATE_COLUMNS = [*per_side("ppg"), "ppg_diff", *per_side("gdpg"), "gdpg_diff"]

# The 34 features in feature table column order.
FEATURE_COLUMNS = [
    *STANDING_COLUMNS,
    "stadium",
    *per_side("last_rank"),
    *FORM_COLUMNS,
    "rank_diff",
    "last_rank_diff",
    "form_diff",
    "gd_diff",
    *RATE_COLUMNS,
    "weather_season",
]

# The same features in model input order.
ALL_FEATURES = (
    *STANDING_COLUMNS,
    "stadium",
    *FORM_COLUMNS,
    "rank_diff",
    "form_diff",
    "gd_diff",
    *RATE_COLUMNS,
    "weather_season",
    *per_side("last_rank"),
    "last_rank_diff",
)


def without(features: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return `features` without the excluded names, preserving order."""
    return tuple(name for name in features if name not in excluded)


REDUCED_FEATURES = without(
    ALL_FEATURES, "weather_season", *per_side("points", "wins", "reds")
)

# Class labels in alphabetical order, keyed by the number of outcomes a model predicts.
CLASSES = {3: ("A", "D", "H"), 2: ("A", "H")}
PROBABILITY_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}


def get_row_id_column(df: DataFrame) -> str:
    """Return the ID column of an input, store or archive table: unique and in file order within a season."""
    return next(
        (name for name in ("match_id", "row_no", "line_no") if name in df.columns),
        "match_id",
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required columns: {', '.join(missing)}"
        )
