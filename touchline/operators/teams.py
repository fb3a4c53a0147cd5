"""Team-level tables: rosters, final standings, last season's ranks and stadium codes.

`bounded` means that every season or league fits in a single task; see `GroupOrdering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.counts import saturating_int_casts
from touchline.functions.dates import KICKOFF_TIME_SQL, shift_season
from touchline.operators.ordering import number_rows
from touchline.operators.sides import explode_team_rows
from touchline.schema import SEASON_KEY, SIDES, TEAM_KEY

# Default for teams with no rank from last season, regardless of league size.
NEWCOMER_RANK = 19


def build_season_rosters(matches: DataFrame, bounded: bool = False) -> DataFrame:
    """Return each season's teams with `roster_no`, the final tiebreaker in the standings.

    Teams are numbered by their first home match; those without one follow, ordered by first away match.
    """
    agg_exprs = [
        "count_if(NOT is_away) AS home_matches",
        "count_if(is_away) AS away_matches",
        "min(match_date) AS first_date",
        "min(struct(is_away, match_date, clock, match_id)) AS first_listing",
    ]
    teams = explode_team_rows(matches).groupBy(*TEAM_KEY).agg(*map(F.expr, agg_exprs))
    return number_rows(
        teams, SEASON_KEY, ["first_listing"], "roster_no", bounded=bounded
    ).drop("first_listing")


def compute_season_totals(matches: DataFrame) -> DataFrame:
    """Sum each team's points and goals per season. Points use only the result, and goals only the goal counts."""
    totals = (
        explode_team_rows(matches)
        .groupBy(*TEAM_KEY)
        .agg(
            F.expr("count(*) AS appearances"),
            F.expr("int(sum(season_points)) AS points"),
            F.expr("coalesce(sum(scored), 0) AS goals_for"),
            F.expr("coalesce(sum(conceded), 0) AS goals_against"),
        )
    )
    return totals.selectExpr("*", "goals_for - goals_against AS gd")


def compute_final_ranks(matches: DataFrame, bounded: bool = False) -> DataFrame:
    """Return season totals with `final_rank`. Unlike in the standings, wins are ignored and team names break ties."""
    rank_order = ["-points", "-gd", "-goals_for", "team"]
    ranked = number_rows(
        compute_season_totals(matches),
        SEASON_KEY,
        rank_order,
        "final_rank",
        bounded=bounded,
    )
    return ranked.withColumns(saturating_int_casts("goals_for", "goals_against", "gd"))


def get_last_season_ranks(
    final_ranks: DataFrame, prior_ranks: DataFrame | None = None
) -> DataFrame:
    """Return each team's `last_rank`, keyed by the season after the one in which it was earned.

    Uses the computed final rank, falling back to the best manually entered rank in `prior_ranks`.
    """
    ranks = final_ranks.selectExpr(*TEAM_KEY, "final_rank", "int(NULL) AS listed_rank")
    if prior_ranks is not None:
        ranks = ranks.unionByName(
            prior_ranks.selectExpr(*TEAM_KEY, "int(NULL) AS final_rank", "listed_rank")
        )
    shifted = ranks.withColumn("season", shift_season("season", 1)).filter(
        "season IS NOT NULL"
    )
    last_ranks = shifted.groupBy(*TEAM_KEY).agg(
        F.expr("coalesce(min(final_rank), min(listed_rank)) AS last_rank")
    )
    return last_ranks.filter("last_rank IS NOT NULL")


def attach_last_rank(
    df: DataFrame,
    ranks: DataFrame,
    prefix: str = "",
    newcomer_rank: int = NEWCOMER_RANK,
) -> DataFrame:
    """Add `<prefix>last_rank` and `<prefix>newcomer` by looking up `<prefix>team` in `get_last_season_ranks` output."""
    rank_col = f"{prefix}last_rank"
    lookup = ranks.selectExpr(
        *SEASON_KEY, f"team AS {prefix}team", f"last_rank AS {rank_col}"
    )
    return df.join(lookup, [*SEASON_KEY, f"{prefix}team"], "left").withColumns(
        {
            f"{prefix}newcomer": F.expr(f"{rank_col} IS NULL"),
            rank_col: F.expr(f"coalesce({rank_col}, {newcomer_rank:d})"),
        }
    )


def attach_last_ranks(
    matches: DataFrame, ranks: DataFrame, newcomer_rank: int = NEWCOMER_RANK
) -> DataFrame:
    """Add `home_last_rank` and `away_last_rank` to matches."""
    for side in SIDES:
        matches = attach_last_rank(matches, ranks, f"{side}_", newcomer_rank)
    return matches


def find_roster_changes(final_ranks: DataFrame) -> DataFrame:
    """Find teams that joined or left between two consecutive stored seasons, keyed by the later season."""
    current = final_ranks.selectExpr(
        *TEAM_KEY, "'joined' AS movement", "appearances", "final_rank"
    )
    previous = current.withColumns(
        {"season": shift_season("season", 1), "movement": F.lit("left")}
    )
    # Every stored season has exactly one team in first place, so this filter gives one row per season.
    consecutive_seasons = current.filter("final_rank = 1").join(
        previous.filter("final_rank = 1"), SEASON_KEY, "left_semi"
    )
    changes = current.join(previous, TEAM_KEY, "left_anti").unionByName(
        previous.join(current, TEAM_KEY, "left_anti")
    )
    return changes.join(consecutive_seasons, SEASON_KEY, "left_semi")


def assign_stadium_codes(matches: DataFrame, bounded: bool = False) -> DataFrame:
    """Assign each home team a zero-based code per league, ordered by its first home match in the league's history."""
    home_teams = matches.groupBy("league", F.expr("home_team AS team")).agg(
        F.expr(
            f"min(struct(season, match_date, {KICKOFF_TIME_SQL} AS clock, match_id)) AS first_match"
        ),
        F.expr("count(*) AS home_matches"),
    )
    return number_rows(
        home_teams, ["league"], ["first_match"], "place", bounded=bounded
    ).selectExpr(
        "league",
        "team",
        "place - 1 AS stadium",
        "first_match.match_id AS first_match_id",
        "home_matches",
    )
