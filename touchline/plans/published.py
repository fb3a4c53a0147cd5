"""Jobs that score and export forecasts published by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation.scoring import (
    score_forecasts,
    get_latest_forecasts,
    find_unscorable_forecasts,
    filter_valid_forecasts,
)
from touchline.functions.probabilities import (
    rounded_percentages,
    three_way_line,
    two_way_line,
)
from touchline.plans.workspace import Workspace
from touchline.schema import SEASON_KEY
from touchline.sources.exports import write_league_text
from touchline.sources.scratch import materialize

SCORED_COLUMNS = [
    *("model_name", "match_id", "forecast_id", "ways", *SEASON_KEY, "ftr"),
    *("predicted", "label", "prediction", "correct", "p_true", "loss"),
]


def score_published_forecasts(
    workspace: Workspace, forecasts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Score and publish the latest forecast per model and match, and quarantine those that can never be scored."""
    results = matches.select("match_id", *SEASON_KEY, "ftr")
    latest_forecasts = materialize(
        get_latest_forecasts(forecasts).join(results, "match_id", "left"), "forecasts"
    )
    workspace.table("quarantine/forecasts").write(
        find_unscorable_forecasts(latest_forecasts)
    )
    return workspace.table("scored_forecasts").write(
        score_forecasts(latest_forecasts).selectExpr(*SCORED_COLUMNS)
    )


def publish_display_lines(
    workspace: Workspace, forecasts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Publish display lines for the latest forecasts of unplayed matches, and export them as text per league."""
    upcoming = matches.filter("ftr IS NULL").select(
        "match_id", "league", "match_date", "home_team", "away_team"
    )
    display_line = (
        F.when(F.col("ways") == 3, three_way_line())
        .otherwise(two_way_line())
        .alias("display_line")
    )
    upcoming_forecasts = (
        filter_valid_forecasts(get_latest_forecasts(forecasts))
        .join(upcoming, "match_id")
        .withColumns(rounded_percentages())
    )
    lines = workspace.table("display_lines").write(
        upcoming_forecasts.select(
            "model_name", "match_id", "ways", "league", "match_date", display_line
        )
    )
    sort_cols = ["match_date", "match_id", "model_name"]
    write_league_text(
        lines, workspace.path("exports/display_lines"), "display_line", sort_cols
    )
    return lines
