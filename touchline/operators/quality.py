"""Data quality checks on stored matches: inconsistencies, duplicates and missing results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schema import MATCH_COLUMNS, MATCH_KEY, ROW_KEY, SEASON_KEY

# Row-level issues. Each one makes standings, final tables and form inconsistent with each other.
ROW_ISSUE_CONDITIONS = {
    "unknown_result": "ftr NOT IN ('H', 'D', 'A')",
    "goals_without_result": "ftr IS NULL AND coalesce(fthg, ftag) IS NOT NULL",
    "result_without_goals": "ftr IS NOT NULL AND (fthg IS NULL OR ftag IS NULL)",
    "result_against_goals": (
        "CASE ftr WHEN 'H' THEN fthg <= ftag WHEN 'D' THEN fthg <> ftag WHEN 'A' THEN fthg >= ftag END"
    ),
    "same_team": "home_team = away_team",
}


def split_played(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split matches into those with a result and those without."""
    return matches.filter("ftr IS NOT NULL"), matches.filter("ftr IS NULL")


def find_match_issues(matches: DataFrame) -> DataFrame:
    """Return one row per stored match and issue, checking `ROW_ISSUE_CONDITIONS` and teams playing twice on a date."""
    issues_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in ROW_ISSUE_CONDITIONS.items()
    )
    row_issues = matches.selectExpr(
        *ROW_KEY, f"explode(array({issues_sql})) AS issue"
    ).filter("issue IS NOT NULL")

    team_date_key = ["league", "match_date", "team"]
    team_rows = matches.selectExpr(
        *ROW_KEY,
        "match_date",
        "explode(array_distinct(array(home_team, away_team))) AS team",
    )
    conflicts = team_rows.groupBy(*team_date_key).count().filter("count > 1")
    schedule_issues = team_rows.join(conflicts, team_date_key, "left_semi").selectExpr(
        *ROW_KEY, "'team_twice_on_date' AS issue"
    )
    return row_issues.unionByName(schedule_issues.distinct()).select(
        "match_id", "issue", *SEASON_KEY
    )


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Keep the latest stored row for each match, with counts of its `copies` and distinct `score_versions`."""
    versions = matches.groupBy(*MATCH_KEY, "fthg", "ftag", "ftr").agg(
        F.expr("max(match_id) AS match_id"), F.expr("count(*) AS copies")
    )
    latest_ids = versions.groupBy(*MATCH_KEY).agg(
        F.expr("max(match_id) AS match_id"),
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS score_versions"),
    )
    deduplicated = matches.join(
        latest_ids.select(*ROW_KEY, "copies", "score_versions"), ROW_KEY
    )
    return deduplicated.selectExpr(
        "match_id", *SEASON_KEY, *MATCH_COLUMNS, "copies", "score_versions"
    )


def classify_unplayed(matches: DataFrame) -> DataFrame:
    """Return the matches without a result, with `kind` set to replayed, overdue or upcoming.

    A match is replayed if the same home/away pairing has a result on or after its date. Otherwise it
    is overdue if the season has a result on a later date.
    """
    pairing_key = [*SEASON_KEY, "home_team", "away_team"]
    played, unplayed = split_played(matches.select("match_id", *MATCH_KEY, "ftr"))
    last_result_dates = played.groupBy(*SEASON_KEY).agg(
        F.expr("max(match_date) AS last_result_date")
    )
    # Aggregate to one row per pairing and date, so duplicates cannot inflate the window partition.
    pairing_dates = (
        matches.join(unplayed.select(*pairing_key).distinct(), pairing_key, "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(F.expr("IF(count(ftr) > 0, match_date, NULL) AS result_date"))
    )
    replays = pairing_dates.selectExpr(
        *MATCH_KEY,
        f"min(result_date) OVER (PARTITION BY {', '.join(pairing_key)} ORDER BY match_date DESC) AS replay_date",
    )
    return (
        unplayed.join(replays, MATCH_KEY)
        .join(last_result_dates, SEASON_KEY, "left")
        .selectExpr(
            "match_id",
            *MATCH_KEY,
            "replay_date",
            "last_result_date",
            """CASE WHEN replay_date IS NOT NULL THEN 'replayed'
                    WHEN last_result_date > match_date THEN 'overdue'
                    ELSE 'upcoming' END AS kind""",
        )
    )
