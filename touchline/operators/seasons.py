"""Season size statistics, size-based partitioning, and numbering of match days and matches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import MATCH_ORDER, kickoff_timestamp
from touchline.operators.ordering import GroupOrdering, deal, get_max_rows_per_task
from touchline.schema import STORAGE_SORT_ORDER, SEASON_KEY, SIDES
from touchline.sources.scratch import materialize


class SeasonSizeStats(NamedTuple):
    """Season and league sizes relative to the per-task row limit.

    Attributes:
        small_seasons: whether every season fits in a single task.
        small_leagues: whether every league fits in a single task.
        ordinary_size: the total size of the seasons within the limit.
        large_seasons: the seasons that exceed the limit.
    """

    small_seasons: bool
    small_leagues: bool
    ordinary_size: int
    large_seasons: DataFrame


def compute_size_stats(
    matches: DataFrame, size_expr: str = "count(*)"
) -> SeasonSizeStats:
    """Compute season and league sizes in one pass. `size_expr` is a SQL aggregate that counts a season's matches."""
    max_rows = get_max_rows_per_task(matches.sparkSession)
    season_sizes = matches.groupBy(*SEASON_KEY).agg(F.expr(f"{size_expr} AS size"))
    agg_exprs = [
        "max(size) AS largest",
        "sum(size) AS total",
        f"sum(IF(size > {max_rows}, 0, size)) AS ordinary",
    ]
    league_sizes = season_sizes.groupBy("league").agg(*map(F.expr, agg_exprs))
    within_limit_exprs = (
        f"count_if({name} > {max_rows}) = 0" for name in ("largest", "total")
    )
    return SeasonSizeStats(
        *league_sizes.selectExpr(
            *within_limit_exprs, "coalesce(sum(ordinary), 0)"
        ).first(),
        season_sizes.filter(f"size > {max_rows}"),
    )


def run_by_season_size(
    matches: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
    size_stats: SeasonSizeStats | None = None,
) -> DataFrame:
    """Apply `transform(matches, bounded)`, which processes each season independently, partitioning by season size.

    Seasons that fit in a task are shuffled once, after which all windows and aggregates are partition-local.
    Larger seasons are processed separately, with each step partitioning by its own finer-grained key.
    The task count scales with the number of matches. Each task holds few season labels, so it writes to
    few partition directories.
    """
    size_stats = size_stats or compute_size_stats(matches)
    range_partition = partial(
        deal,
        key=STORAGE_SORT_ORDER,
        count=len(SIDES) * size_stats.ordinary_size,
        in_ranges=True,
    )
    if size_stats.small_seasons:
        return transform(range_partition(matches), True)
    large_seasons = materialize(size_stats.large_seasons, "large-seasons")
    bounded_result = transform(
        range_partition(matches.join(large_seasons, SEASON_KEY, "left_anti")), True
    )
    return bounded_result.unionByName(
        transform(
            materialize(
                matches.join(large_seasons, SEASON_KEY, "left_semi"), "matches"
            ),
            False,
        )
    )


def number_match_days(matches: DataFrame) -> DataFrame:
    """Number each season's match dates from 1. The window holds one row per date, regardless of league size."""
    match_days = matches.groupBy(*SEASON_KEY, "match_date").agg(
        F.expr("count(kickoff_time) > 0 AS timed")
    )
    return match_days.selectExpr(
        *SEASON_KEY,
        "match_date",
        "row_number() OVER (PARTITION BY league, season ORDER BY match_date) AS day_no",
        "int(count(*) OVER (PARTITION BY league, season)) AS season_days",
        "max(timed) OVER (PARTITION BY league, season) AS timed",
    )


def add_match_order(matches: DataFrame) -> DataFrame:
    """Add `kickoff`, the chronological `match_no`, and `slot`, the index of the pre-match standings snapshot.

    Seasons with kickoff times get a new snapshot after every match, other seasons after every match day.
    """
    numbered = GroupOrdering(matches, SEASON_KEY, MATCH_ORDER).number(
        matches, "match_no"
    )
    with_match_days = numbered.join(
        number_match_days(matches), [*SEASON_KEY, "match_date"]
    )
    return with_match_days.withColumns(
        {"kickoff": kickoff_timestamp(), "slot": F.expr("IF(timed, match_no, day_no)")}
    ).drop("day_no", "season_days")
