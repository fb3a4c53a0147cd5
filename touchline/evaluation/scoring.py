"""Score forecasts against match results.

The other modules in this package take `graded`, the output of `score_forecasts`, and a list `by` of grouping columns,
so that one pass covers many models, leagues or seasons. They always group by `ways` as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import probabilities
from touchline.operators.dedupe import deduplicate_keep_last
from touchline.schema import CLASSES, PROBABILITY_COLUMNS

# SQL array of a row's classes, in label order.
CLASS_ARRAY_SQL = f"IF(ways = 3, array{CLASSES[3]}, array{CLASSES[2]})"


def class_probability_sql(outcome_col: str) -> str:
    """Build SQL for the predicted probability of the class named in `outcome_col`."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {column}" for label, column in PROBABILITY_COLUMNS.items()
    )
    return f"CASE {outcome_col} {when_clauses} END"


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each model and match, whether or not it is valid."""
    return deduplicate_keep_last(
        forecasts, ["model_name", "match_id"], ["issued_at", "forecast_id"]
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose probabilities are all in [0, 1] and add `ways`. Probabilities are not normalized."""
    return forecasts.filter(probabilities.has_valid_probabilities()).withColumn(
        "ways", probabilities.ways()
    )


def score_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep valid forecasts whose `ftr` is one of their classes, and add prediction and loss columns."""
    scorable = filter_valid_forecasts(forecasts).filter(
        "ftr IN ('H', 'A') OR (ftr = 'D' AND ways = 3)"
    )
    graded = scorable.withColumn(
        "predicted", probabilities.most_likely_class()
    ).selectExpr(
        "*",
        f"int(array_position({CLASS_ARRAY_SQL}, ftr)) - 1 AS label",
        f"int(array_position({CLASS_ARRAY_SQL}, predicted)) - 1 AS prediction",
        "predicted = ftr AS correct",
        f"{class_probability_sql('ftr')} AS p_true",
    )
    return graded.withColumn("loss", probabilities.clipped_log_loss("p_true"))


def score_latest_forecasts(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Score the latest forecast per model and match, without falling back to an earlier one if it is invalid."""
    return score_forecasts(get_latest_forecasts(forecasts).join(matches, "match_id"))


def find_unscorable_forecasts(latest_forecasts: DataFrame) -> DataFrame:
    """Return forecasts that can never be scored, with a `reason`. The input must be left-joined to its matches."""
    return latest_forecasts.filter(
        F.col("league").isNull() | ~probabilities.has_valid_probabilities()
    ).selectExpr(
        "forecast_id",
        "model_name",
        "match_id",
        *PROBABILITY_COLUMNS.values(),
        "IF(league IS NULL, 'unknown match', 'unusable probabilities') AS reason",
    )


def explode_classes(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each forecast into one row per `outcome`, with its `probability` and `hit` (1 if it occurred, else 0).

    Two-way forecasts yield only the home win, since the away win is its complement.
    """
    outcomes = graded.selectExpr(
        "*", f"explode(IF(ways = 3, array{CLASSES[3]}, array('H'))) AS outcome"
    )
    return outcomes.selectExpr(
        *by,
        "ways",
        "outcome",
        f"{class_probability_sql('outcome')} AS probability",
        "int(outcome = ftr) AS hit",
    )
