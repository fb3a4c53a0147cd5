"""League standings as they stood before each match, at the start of each day, or now."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.counts import saturating_int_casts
from touchline.functions.dates import KICKOFF_TIME_SQL, MATCH_ORDER
from touchline.operators.live_rank import compute_rank_terms
from touchline.operators.ordering import GroupOrdering, number_rows
from touchline.operators.seasons import (
    run_by_season_size,
    number_match_days,
    compute_size_stats,
)
from touchline.operators.sides import WIN_POINTS, pivot_sides, explode_team_rows
from touchline.operators.teams import build_season_rosters
from touchline.schema import ROW_KEY, SEASON_KEY, STANDING_VALUES, TEAM_KEY, without
from touchline.sources.scratch import materialize

# What a team's row adds to its standing. A match counts once both goal counts are known.
COUNTERS = {
    name: f"IF(table_points IS NULL, 0, {gain})"
    for name, gain in {
        "games": "1",
        "wins": f"int(table_points = {WIN_POINTS})",
        "points": "table_points",
        "goals_for": "scored",
        "goals_against": "conceded",
        "yellows": "yellow_cards",
        "reds": "red_cards",
    }.items()
}
TABLE_ORDER = ["-points", "-gd", "-wins", "-goals_for"]
TABLE_COLUMNS = [*COUNTERS, "gd", "table_rank"]

# Which results a match sees: those of all earlier rows if the season has kickoff times and otherwise
# of earlier dates ("row"), those of earlier kickoffs ("kickoff"), or those of earlier dates ("day").
SNAPSHOTS = ("row", "kickoff", "day")

_COUNTER_SUM_EXPRS = [f"sum({gain}) AS {name}" for name, gain in COUNTERS.items()]
_TOTAL_COLUMNS = without(STANDING_VALUES, "rank")
_GOAL_DIFFERENCE_EXPR = "goals_for - goals_against AS gd"
# A season's daily tables have a row per team and date, about eight of which weigh as much as a match.
_DAILY_TABLES_SIZE_EXPR = """greatest(count(*), approx_count_distinct(match_date, 0.1)
    * greatest(approx_count_distinct(home_team, 0.1), approx_count_distinct(away_team, 0.1)) DIV 8)"""
_ROW_NO_EXPR = "2 * match_no + int(is_away)"
# Greater than any match number or moment.
_MAX_MOMENT = f"{2**62}L"
# A kickoff as text that sorts by date and then clock, and a text that sorts after them all.
_KICKOFF = f"concat(hex(unix_date(match_date) + {2**31}L), {KICKOFF_TIME_SQL})"
_NO_KICKOFF = "'G'"


def _build_team_series(
    matches: DataFrame, bounded: bool, snapshot: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, GroupOrdering]:
    """The team rows and their order. A row sees the results of all rows with a lower `moment`."""
    if snapshot not in SNAPSHOTS:
        raise ValueError(
            f"snapshot must be one of {', '.join(SNAPSHOTS)}, not {snapshot!r}"
        )
    sequence = GroupOrdering(matches, SEASON_KEY, MATCH_ORDER, bounded=bounded)
    numbered = sequence.number(matches, "match_no", "bigint")
    if snapshot == "row":
        numbered = sequence.overall(
            numbered, {"times": "count(kickoff_time)"}, source=matches
        )
        numbered = numbered.selectExpr(
            "*", "IF(times > 0, match_no, unix_date(match_date)) AS moment"
        )
    elif snapshot == "kickoff":
        numbered = numbered.selectExpr("*", f"{_KICKOFF} AS moment")
    else:
        numbered = numbered.selectExpr("*", "bigint(unix_date(match_date)) AS moment")
    sides = explode_team_rows(
        sequence.stage(numbered), keep=["match_no", "moment", *keep]
    )
    series = GroupOrdering(sides, TEAM_KEY, ["match_no", "is_away"], bounded=bounded)
    return sides if bounded or series.is_cut else series.deal(sides), series


def _add_running_totals(sides: DataFrame, series: GroupOrdering) -> DataFrame:
    """Add the team's counters as its match sees them, and `since`, the moment of its previous row."""
    sides = series.look_back(sides, 1, {"since": "lag(moment) OVER ({window})"})
    sides = series.stage(series.running_sum(sides, COUNTERS, up_to="previous"))
    # A team's further rows of one moment see what its first one sees.
    return series.carry_forward(
        sides, {name: f"IF(since = moment, NULL, {name})" for name in COUNTERS}
    )


def compute_running_totals(matches: DataFrame, snapshot: str = "row") -> DataFrame:
    """The team rows with the season's games, wins, points, goals and cards before each match."""
    totals = run_by_season_size(
        matches,
        lambda seasons, bounded: _add_running_totals(
            *_build_team_series(seasons, bounded, snapshot)
        ),
    )
    return totals.withColumns(saturating_int_casts(*COUNTERS))


def compute_season_standings(
    matches: DataFrame,
    bounded: bool,
    snapshot: str = "row",
    extend: Callable[[DataFrame, GroupOrdering], DataFrame] | None = None,
    extra_values: Sequence[str] = (),
    keep: Sequence[str] = (),
    per_team: Sequence[str] = (),
) -> DataFrame:
    """`match_standings` as a job for `by_season_size`.

    `extend` may add `extra_values` to the team rows while these are sorted by team anyway. If `bounded`, that sort
    also spreads the columns `per_team` from rows marked `no_match`, which list a team on both sides, to its matches.
    """
    # A local pass takes the columns to keep along on the home row. One that is shuffled joins them at its end.
    luggage = ["kept"] if keep and bounded else []
    packed = matches.withColumn("kept", F.struct(*keep)) if luggage else matches
    sides, series = _build_team_series(
        packed,
        bounded,
        snapshot,
        [*luggage, *per_team, "no_match"] if per_team else luggage,
    )
    if per_team:
        sides = series.overall(
            series.sort(sides), {name: f"max({name})" for name in per_team}
        ).filter("NOT no_match")
        extra_values = [*extra_values, *per_team]
    ranking = {
        name: COUNTERS[name]
        for name in ("points", "wins", "goals_for", "goals_against")
    }
    closing = {f"closing_{name}": f"sum({gain})" for name, gain in ranking.items()}
    # Full ties go by first home match; teams without one follow by first away match.
    listing = {
        "first_listed": f"min(match_no + IF(is_away, {_MAX_MOMENT}, 0))",
        "last_row": f"max({_ROW_NO_EXPR})",
    }
    totals = _add_running_totals(sides, series)
    if extend:
        totals = extend(series.stage(totals), series)
    totals = series.overall(totals, {**closing, **listing}, source=sides)

    # A team holds the totals before each of its rows up to that row's moment, and its closing totals for ever.
    states = totals.selectExpr(
        "*",
        f"explode(IF({_ROW_NO_EXPR} = last_row, array(false, true), array(false))) AS closing",
    ).selectExpr(
        *ROW_KEY,
        *(
            "is_away",
            "games",
            "yellows",
            "reds",
            "first_listed",
            "closing",
            *extra_values,
        ),
        *(f"IF(closing, closing_{name}, {name}) AS {name}" for name in ranking),
        "IF(closing, moment, since) AS since",
        f"IF(closing, {_NO_KICKOFF if snapshot == 'kickoff' else _MAX_MOMENT}, moment) AS until",
        *(f"IF(is_away, NULL, {name}) AS {name}" for name in luggage),
    )
    # A team's further rows of one moment sort before its first, so that it is never ahead of itself.
    best_first = [*TABLE_ORDER, "first_listed", "NOT since <=> until"]
    identity = ["match_id", "is_away", "closing"]
    terms = compute_rank_terms(
        states.selectExpr("*", _GOAL_DIFFERENCE_EXPR),
        SEASON_KEY,
        best_first,
        identity,
        bounded,
    )
    terms = terms.filter("NOT closing").withColumns(
        saturating_int_casts(*_TOTAL_COLUMNS)
    )
    paired = pivot_sides(
        terms, [*STANDING_VALUES, *extra_values], summed=["rank"], listed=luggage
    )
    if luggage:
        return paired.selectExpr("*", "inline(kept)").drop("kept")
    # The planner underestimates the standings, which are as long as the matches and must not be broadcast.
    return (
        paired.hint("merge").join(matches.select(*ROW_KEY, *keep), ROW_KEY)
        if keep
        else paired
    )


def compute_match_standings(
    matches: DataFrame, snapshot: str = "row", keep: Sequence[str] = ()
) -> DataFrame:
    """Both teams' rank, points, wins, goal difference, games and cards before each match; see `SNAPSHOTS`.

    The rank is among all teams of the season, idle ones included. The columns `keep` come along.
    """
    return run_by_season_size(
        matches,
        lambda seasons, bounded: compute_season_standings(
            seasons, bounded, snapshot, keep=keep
        ),
    )


def measure_rank_leakage(matches: DataFrame) -> DataFrame:
    """Per season, how far results of matches with the same kickoff have moved the pre-match ranks."""

    def shifts_of(seasons: DataFrame, bounded: bool) -> DataFrame:
        seen, fair = (
            compute_season_standings(seasons, bounded, snapshot).alias(snapshot)
            for snapshot in ("row", "kickoff")
        )
        return seen.join(fair.hint("merge"), ROW_KEY).selectExpr(
            *SEASON_KEY,
            *(
                f"abs(row.{side}_rank - kickoff.{side}_rank) AS {side}"
                for side in ("home", "away")
            ),
        )

    shifts = run_by_season_size(matches, shifts_of)
    leaks = shifts.groupBy(*SEASON_KEY).agg(
        F.expr("count_if(home + away > 0) AS leaked"),
        F.expr("sum(home + away) AS total_shift"),
        F.expr("int(max(greatest(home, away))) AS max_shift"),
    )
    kickoffs = matches.groupBy(
        *SEASON_KEY, "match_date", F.expr(KICKOFF_TIME_SQL)
    ).count()
    seasons = kickoffs.groupBy(*SEASON_KEY).agg(
        F.expr("sum(count) AS n_matches"),
        F.expr("sum(IF(count > 1, count, 0)) AS simultaneous"),
    )
    return seasons.join(leaks, SEASON_KEY, "left").fillna(0)


def build_daily_tables(matches: DataFrame) -> DataFrame:
    """The whole table at the start of each match day: every team of the season on every `table_date`."""
    return run_by_season_size(
        matches,
        _build_season_tables,
        compute_size_stats(matches, _DAILY_TABLES_SIZE_EXPR),
    )


def _aggregate_team_days(matches: DataFrame, days: DataFrame | None) -> DataFrame:
    """What each team gains on each date, with its `roster_no`. Without `days`, a season has to suit one task."""
    by_date = explode_team_rows(matches).groupBy(*TEAM_KEY, "match_date")
    if days is not None:
        played = by_date.agg(*map(F.expr, _COUNTER_SUM_EXPRS)).join(
            days, [*SEASON_KEY, "match_date"]
        )
        return played.join(build_season_rosters(matches), TEAM_KEY)
    season, team = (f"PARTITION BY {', '.join(key)}" for key in (SEASON_KEY, TEAM_KEY))
    listing = "min(struct(is_away, match_date, clock, match_id)) AS listing"
    return (
        by_date.agg(*map(F.expr, [*_COUNTER_SUM_EXPRS, listing]))
        .selectExpr("*", f"dense_rank() OVER ({season} ORDER BY match_date) AS day_no")
        .selectExpr(
            "*",
            f"max(day_no) OVER ({season}) AS season_days",
            f"min(listing) OVER ({team}) AS first_listing",
        )
        .selectExpr(
            "*",
            f"dense_rank() OVER ({season} ORDER BY first_listing, team) AS roster_no",
        )
    )


def _build_season_tables(matches: DataFrame, bounded: bool) -> DataFrame:
    days = (
        None
        if bounded
        else materialize(number_match_days(matches).drop("timed"), "days")
    )
    # One row per team and day, so the calendar bounds this window.
    by_day = f"OVER (PARTITION BY {', '.join(TEAM_KEY)} ORDER BY day_no)"
    played = _aggregate_team_days(matches, days).selectExpr(
        "*",
        *(f"sum({name}) {by_day} AS total_{name}" for name in COUNTERS),
        f"lag(day_no, 1, 0) {by_day} AS previous_day",
        f"lead(day_no) {by_day} IS NULL AND day_no < season_days AS ends_early",
    )
    # A team holds its earlier totals up to each of its days, and its closing totals after the last.
    spells = played.selectExpr(
        "*", "explode(IF(ends_early, array(false, true), array(false))) AS closing"
    ).selectExpr(
        *(*TEAM_KEY, "roster_no", "match_date", "day_no AS own_day"),
        *(f"total_{name} - IF(closing, 0, {name}) AS {name}" for name in COUNTERS),
        "IF(closing, day_no, previous_day) + 1 AS first_day",
        "IF(closing, season_days, day_no) AS last_day",
    )
    entries = spells.selectExpr(
        "*", _GOAL_DIFFERENCE_EXPR, "explode(sequence(first_day, last_day)) AS day_no"
    )
    table = [*SEASON_KEY, "day_no"]
    best_first = [*TABLE_ORDER, "roster_no"]
    if bounded:
        # Some team plays on every match day, and brings its date.
        date = F.expr(
            f"max(IF(day_no = own_day, match_date, NULL)) OVER (PARTITION BY {', '.join(table)})"
        )
        dated = number_rows(
            entries, table, best_first, "table_rank", bounded=True
        ).withColumn("match_date", date)
    else:
        entries = entries.drop("match_date", "own_day", "first_day", "last_day")
        dated = number_rows(entries, table, best_first, "table_rank").join(days, table)
    dated = dated.withColumns(saturating_int_casts(*COUNTERS, "gd"))
    return dated.selectExpr(
        *SEASON_KEY, "match_date AS table_date", "team", *TABLE_COLUMNS
    )


def build_current_tables(matches: DataFrame) -> DataFrame:
    """Each season's table after all its matches so far, with full ties broken by name."""
    totals = (
        explode_team_rows(matches)
        .groupBy(*TEAM_KEY)
        .agg(*map(F.expr, _COUNTER_SUM_EXPRS))
        .selectExpr("*", _GOAL_DIFFERENCE_EXPR)
    )
    return number_rows(
        totals, SEASON_KEY, [*TABLE_ORDER, "team"], "table_rank"
    ).withColumns(saturating_int_casts(*COUNTERS, "gd"))
