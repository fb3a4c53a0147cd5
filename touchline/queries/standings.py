"""Queries for the feature inputs: match order, standings, final tables and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import previous_season
from touchline.operators import form, outcomes, seasons, sides, standings, teams
from touchline.operators.features import with_home_away_diffs
from touchline.schema import (
    FORM_COLUMNS,
    FORM_VALUES,
    SEASON_KEY,
    STANDING_COLUMNS,
    TEAM_KEY,
    per_side,
)
from touchline.sources.tables import read_table


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_matches")


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's sequence number within its season and the index of its standings snapshot (`slot`)."""
    ordered = seasons.add_match_order(_read_matches(spark, data_dir))
    return ordered.select(
        "match_id", *SEASON_KEY, "kickoff", "match_no", "timed", "slot"
    )


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with goals, cards and points from that team's perspective."""
    return sides.explode_team_rows(_read_matches(spark, data_dir)).selectExpr(
        "match_id",
        "side",
        *SEASON_KEY,
        "match_date",
        "team",
        "opponent",
        "scored AS goals_for",
        "conceded AS goals_against",
        "yellow_cards AS yellows",
        "red_cards AS reds",
        "form_points",
        "season_points",
        "table_points",
    )


def season_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's teams with `roster_no`, the final tiebreaker in the standings."""
    rosters = teams.build_season_rosters(_read_matches(spark, data_dir))
    return rosters.select(
        *TEAM_KEY, "roster_no", "home_matches", "away_matches", "first_date"
    )


def running_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative season totals before each of its matches."""
    totals = standings.compute_running_totals(_read_matches(spark, data_dir))
    return totals.select("match_id", "side", *TEAM_KEY, *standings.COUNTERS)


def league_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full league table at the start of every match day, including teams not playing that day."""
    return standings.build_daily_tables(_read_matches(spark, data_dir))


def standings_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' rank, points, wins, goal difference, games and cards just before each match."""
    return standings.compute_match_standings(
        _read_matches(spark, data_dir), "row"
    ).select("match_id", *STANDING_COLUMNS)


def standings_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match standings, excluding the results of matches with the same kickoff time."""
    return standings.compute_match_standings(
        _read_matches(spark, data_dir), "kickoff"
    ).select("match_id", *STANDING_COLUMNS)


def standings_at_day_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match standings as of the start of the day, using only results available to a day-ahead run."""
    return standings.compute_match_standings(
        _read_matches(spark, data_dir), "day"
    ).select("match_id", *STANDING_COLUMNS)


def rank_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per season how often and by how much leakage from simultaneous matches shifts pre-match ranks."""
    return standings.measure_rank_leakage(_read_matches(spark, data_dir))


def final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points, goals and final rank per season."""
    return teams.compute_final_ranks(_read_matches(spark, data_dir)).drop("appearances")


def last_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' computed previous-season rank, falling back to `prior_ranks`, then the newcomer default."""
    matches = _read_matches(spark, data_dir)
    ranks = teams.get_last_season_ranks(
        teams.compute_final_ranks(matches), read_table(spark, data_dir, "prior_ranks")
    )
    return with_home_away_diffs(
        teams.attach_last_ranks(matches, ranks), "last_rank"
    ).select(
        "match_id",
        previous_season().alias("previous_season"),
        *per_side("last_rank"),
        "last_rank_diff",
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that joined or left each league between seasons, which also exposes misspelt names."""
    return teams.find_roster_changes(
        teams.compute_final_ranks(_read_matches(spark, data_dir))
    )


def rolling_goal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean goals scored and conceded over its previous five rows."""
    return form.team_form(_read_matches(spark, data_dir)).select(
        "match_id", "side", "team", "l5_scored", "l5_conceded"
    )


def weighted_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recency-weighted points over its previous five rows, forward-filled if any is unplayed."""
    return form.team_form(_read_matches(spark, data_dir)).select(
        "match_id", "side", "team", "form"
    )


def form_last_five_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form over their last five played matches, so that fixtures reflect the latest result."""
    match_form = sides.pivot_sides(
        form.team_form(_read_matches(spark, data_dir), unplayed="skip"), FORM_VALUES
    )
    return with_home_away_diffs(match_form.select("match_id", *FORM_COLUMNS), "form")


def stadium_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each home team a numeric code, in order of its first home match in the league's history."""
    return teams.assign_stadium_codes(_read_matches(spark, data_dir))


def outcomes_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and team strength metrics by the difference between the teams' pre-match ranks."""
    return outcomes.aggregate_by_rank_gap(_read_matches(spark, data_dir))


def weather_season_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and goals by league and weather season (winter, spring, summer, autumn)."""
    return outcomes.aggregate_by_weather_season(_read_matches(spark, data_dir))
