"""Recent form: mean goals and recency-weighted points over a team's previous matches of the season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordering import GroupOrdering
from touchline.operators.seasons import run_by_season_size
from touchline.operators.sides import SERIES_ORDER, explode_team_rows
from touchline.schema import FORM_VALUES, TEAM_KEY

# One weight per previous match, oldest first. The number of weights sets the form window size.
FORM_WEIGHTS = (1, 2, 3, 4, 5)


def with_form(
    sides: DataFrame,
    series: GroupOrdering,
    unplayed: str = "freeze",
    weights: Sequence[float] = FORM_WEIGHTS,
) -> DataFrame:
    """Add `l5_scored`, `l5_conceded` and `form` to team rows. All three start each season at 0.

    `unplayed` controls how a row without a result is handled:

    - "freeze": the row counts towards the window, and weighted points stay unchanged until it leaves
      the window. Its own values are forward-filled from before the team's last result.
    - "skip": the row is excluded from the window, so every row uses the team's last played matches.
    """
    if unplayed == "freeze":
        windowed = series.look_back(
            sides, len(weights), _form_window_exprs(weights, newest=1)
        )
        valid_col, up_to = "has_result", "row"
    elif unplayed == "skip":
        sides = sides.selectExpr("*", "form_points IS NOT NULL AS played")
        windowed = series.split_by("played").look_back(
            sides, len(weights) - 1, _form_window_exprs(weights, newest=0)
        )
        valid_col, up_to = "played", "previous"
    else:
        raise ValueError(f"unplayed must be 'freeze' or 'skip', not {unplayed!r}")
    masked_exprs = {name: f"IF({valid_col}, {name}, NULL)" for name in FORM_VALUES}
    forward_filled = series.carry_forward(series.stage(windowed), masked_exprs, up_to)
    return forward_filled.fillna(0.0, list(FORM_VALUES)).drop("played")


def _form_window_exprs(weights: Sequence[float], newest: int) -> dict[str, str]:
    """Build SQL for the three form metrics over a window ending `newest` rows back. Null points make `form` null."""
    window_spec = f"{{window}} ROWS BETWEEN {newest + len(weights) - 1} PRECEDING AND {newest} PRECEDING"
    weighted_terms = (
        f"{float(weight)}D * lag(form_points, {offset}, 0) OVER ({{window}})"
        for offset, weight in enumerate(reversed(weights), newest)
    )
    return {
        "l5_scored": f"avg(scored) OVER ({window_spec})",
        "l5_conceded": f"avg(conceded) OVER ({window_spec})",
        "form": " + ".join(weighted_terms),
    }


def team_form(
    matches: DataFrame,
    unplayed: str = "freeze",
    weights: Sequence[float] = FORM_WEIGHTS,
) -> DataFrame:
    """Explode `matches` into team rows and add form metrics; see `with_form`."""

    def compute_form(season_matches: DataFrame, bounded: bool) -> DataFrame:
        sides = explode_team_rows(season_matches)
        return with_form(
            sides,
            GroupOrdering(sides, TEAM_KEY, SERIES_ORDER, bounded=bounded),
            unplayed,
            weights,
        )

    return run_by_season_size(matches, compute_form)


def get_latest_results(sides: DataFrame, count: int = len(FORM_WEIGHTS)) -> DataFrame:
    """Return each team's last `count` rows with their `age` (1 is latest). Spark applies the limit before the shuffle."""
    newest_first = ", ".join(f"{name} DESC" for name in SERIES_ORDER)
    recency_rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(TEAM_KEY)} ORDER BY {newest_first})"
    )
    return sides.withColumn("age", recency_rank).filter(F.col("age") <= count)


def compute_current_form(
    latest_results: DataFrame, weights: Sequence[float] = FORM_WEIGHTS
) -> DataFrame:
    """Compute each team's form for its next match from `get_latest_results` output that includes a `played` count."""
    weight = F.element_at(
        F.lit([float(value) for value in reversed(weights)]), F.col("age")
    )
    return latest_results.groupBy(*TEAM_KEY).agg(
        F.expr("max(played) AS played"),
        F.expr("max(match_date) AS last_date"),
        F.expr("coalesce(avg(scored), 0D) AS l5_scored"),
        F.expr("coalesce(avg(conceded), 0D) AS l5_conceded"),
        F.sum(weight * F.col("form_points")).alias("form"),
    )
