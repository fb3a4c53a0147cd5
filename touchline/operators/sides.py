"""Reshape matches between one row per match and one row per team per match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import KICKOFF_TIME_SQL
from touchline.schema import ROW_KEY, SIDES

WIN_POINTS = 3
DRAW_POINTS = 1

# If a match has the same team on both sides, the home row sorts first.
SERIES_ORDER = ["match_date", "clock", "match_id", "is_away"]


def explode_team_rows(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each match into two rows with each team's goals, cards and points, plus the `keep` columns.

    The three points columns differ when the result is missing or malformed: `form_points` is
    null, `season_points` is 0, and `table_points` counts a draw if both goal counts are known.
    """
    team_rows = matches.selectExpr(
        "*", "explode(array(false, true)) AS is_away"
    ).selectExpr(
        *ROW_KEY,
        *keep,
        "match_date",
        f"{KICKOFF_TIME_SQL} AS clock",
        "is_away",
        "IF(is_away, 'away', 'home') AS side",
        "IF(is_away, away_team, home_team) AS team",
        "IF(is_away, home_team, away_team) AS opponent",
        "IF(is_away, ftag, fthg) AS scored",
        "IF(is_away, fthg, ftag) AS conceded",
        "coalesce(IF(is_away, ay, hy), 0) AS yellow_cards",
        "coalesce(IF(is_away, ar, hr), 0) AS red_cards",
        "ftr IS NOT NULL AS has_result",
        f"""CASE WHEN ftr = IF(is_away, 'A', 'H') THEN {WIN_POINTS}
                 WHEN ftr = 'D' THEN {DRAW_POINTS}
                 WHEN ftr IN ('H', 'A') THEN 0 END AS form_points""",
    )
    return team_rows.selectExpr(
        "*",
        "coalesce(form_points, 0) AS season_points",
        f"IF(scored IS NULL OR conceded IS NULL, NULL, coalesce(form_points, {DRAW_POINTS})) AS table_points",
    )


def pivot_sides(
    team_rows: DataFrame,
    value_cols: Sequence[str],
    summed: Sequence[str] = (),
    listed: Sequence[str] = (),
) -> DataFrame:
    """Pivot team rows to one row per match, with a `home_` and an `away_` column for each numeric value column.

    A side may have multiple rows, which must agree on all value columns except the `summed` ones. Each
    `listed` column is collected into a single array of its non-null values.
    """
    agg_exprs = [f"collect_list({name}) AS {name}" for name in listed]
    for name in value_cols:
        for side in SIDES:
            side_value = f"IF(is_away = {side == 'away'}, {name}, NULL)"
            agg_exprs.append(
                f"int(sum({side_value})) AS {side}_{name}"
                if name in summed
                else f"max({side_value}) AS {side}_{name}"
            )
    return team_rows.groupBy(*ROW_KEY).agg(*map(F.expr, agg_exprs))
