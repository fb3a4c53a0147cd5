"""Match outcomes aggregated by individual features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import weather_season
from touchline.operators.features import with_home_away_diffs, with_per_game_rates
from touchline.operators.standings import compute_match_standings
from touchline.schema import CLASSES

_RESULT_AGG_EXPRS = (
    "count(*) AS n_matches",
    "count_if(ftr = 'H') AS home_wins",
    "count_if(ftr = 'D') AS draws",
    "count_if(ftr = 'A') AS away_wins",
)


def aggregate_by_rank_gap(matches: DataFrame) -> DataFrame:
    """Aggregate result counts and mean team strength metrics by pre-match rank difference."""
    results = compute_match_standings(matches, keep=["ftr"]).filter(
        F.col("ftr").isin(*CLASSES[3])
    )
    return (
        with_home_away_diffs(with_per_game_rates(results), "rank", "gd")
        .groupBy("rank_diff")
        .agg(
            *map(F.expr, _RESULT_AGG_EXPRS),
            *(
                F.expr(f"avg({name}) AS mean_{name}")
                for name in ("home_ppg", "away_ppg", "gd_diff")
            ),
        )
    )


def aggregate_by_weather_season(matches: DataFrame) -> DataFrame:
    """Aggregate result counts and mean goals by league and weather season (winter, spring, summer, autumn)."""
    return (
        matches.filter(F.col("ftr").isin(*CLASSES[3]))
        .groupBy("league", weather_season().alias("weather_season"))
        .agg(
            *map(F.expr, _RESULT_AGG_EXPRS),
            F.expr("avg(bigint(fthg) + ftag) AS mean_goals"),
        )
    )
