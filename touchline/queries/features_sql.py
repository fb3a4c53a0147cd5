"""DuckDB SQL equivalents of the queries in `features`."""

from touchline.queries.ingest_sql import FILE_LINES, MATCH_VALUES
from touchline.queries.standings_sql import (
    FROZEN_FORM,
    LAST_RANKS,
    MATCH_FORM,
    PLAYED_FORM,
    SIDES,
    STADIUMS,
    STORED,
    WEATHER_SEASON,
    build_standings_ctes,
)
from touchline.queries.store_sql import REFRESHED


def build_features_cte(order_column: str = "slot", form: str = FROZEN_FORM) -> str:
    """Build the `features` CTE and its upstream CTEs from the `matches` relation."""
    return f"""{SIDES}, {build_standings_ctes(order_column)}, {LAST_RANKS}, {STADIUMS}, {form}, {MATCH_FORM}, features AS (
  SELECT match_id, league, {MATCH_VALUES}, season, s.* EXCLUDE (league, season, match_id), stadium,
         home_last_rank, away_last_rank, f.* EXCLUDE (league, season, match_id),
         home_rank - away_rank AS rank_diff, home_last_rank - away_last_rank AS last_rank_diff,
         home_form - away_form AS form_diff, home_gd - away_gd AS gd_diff,
         if(home_games = 0, 0, home_points / home_games) AS home_ppg,
         if(away_games = 0, 0, away_points / away_games) AS away_ppg, home_ppg - away_ppg AS ppg_diff,
         if(home_games = 0, 0, home_gd / home_games) AS home_gdpg,
         if(away_games = 0, 0, away_gd / away_games) AS away_gdpg, home_gdpg - away_gdpg AS gdpg_diff,
         {WEATHER_SEASON} AS weather_season
  FROM matches
  JOIN standings_by_{order_column} s USING (league, season, match_id)
  JOIN last_ranks USING (league, season, match_id)
  JOIN match_form f USING (league, season, match_id)
  JOIN (SELECT league, team AS home_team, stadium FROM stadiums) USING (league, home_team)
)"""


BUILD_FEATURE_TABLE = f"WITH {STORED}, {build_features_cte()} SELECT * FROM features"

CORRECTED_FEATURE_TABLE = f"WITH {STORED}, {build_features_cte('kickoff_no', PLAYED_FORM)} SELECT * FROM features"

SEASON_FILES_TO_FEATURES = f"""
WITH {FILE_LINES}, matches AS (SELECT *, line_no AS match_id FROM loaded), {build_features_cte()}
SELECT league, match_id AS line_no, * EXCLUDE (league, match_id) FROM features"""

REFRESH_FEATURE_TABLE = f"""
WITH {REFRESHED}, matches AS (SELECT *, row_no AS match_id FROM refreshed), {build_features_cte()}
SELECT league, match_id AS row_no, * EXCLUDE (league, match_id),
       league IN (SELECT league FROM changed_seasons) AS league_changed
FROM features"""

EXPORT_FEATURE_CSV = f"""
WITH {STORED}, {build_features_cte()}
SELECT match_id, league,
       row_number() OVER (PARTITION BY league ORDER BY match_date DESC, coalesce(kickoff_time, '00:00') DESC,
                                                       home_team DESC, match_id DESC) AS export_no,
       * EXCLUDE (match_id, league)
FROM features"""

SPLIT = """CASE WHEN season IN ('17-18', '18-19', '19-20', '20-21', '21-22') THEN 'train'
  WHEN season IN ('22-23', '23-24') THEN 'valid' WHEN season IN ('24-25', '25-26') THEN 'test' ELSE 'other' END"""

SEASON_SPLIT_SIZES = f"""
SELECT len(classes)::INTEGER AS ways, split, ftr AS outcome, strpos(classes, ftr)::INTEGER - 1 AS label,
       count(*) AS n_matches, (sum(count(*)) OVER (PARTITION BY classes, split))::BIGINT AS split_matches,
       n_matches / split_matches AS prevalence
FROM (SELECT ftr, {SPLIT} AS split, unnest(['ADH', 'AH']) AS classes FROM stored_matches WHERE ftr IN ('H', 'D', 'A'))
WHERE contains(classes, ftr) GROUP BY classes, split, ftr"""


def _build_training_set_sql(classes: list[str]) -> str:
    return f"""
WITH {STORED}, {build_features_cte()}
SELECT match_id, row_number() OVER (ORDER BY match_date, kickoff_time NULLS LAST, home_team, match_id) AS input_no,
       league, {SPLIT} AS split, list_position({classes}, ftr) - 1 AS label,
       home_rank, away_rank, home_points, away_points, home_wins, away_wins, home_gd, away_gd, home_games, away_games,
       home_yellows, away_yellows, home_reds, away_reds, stadium, home_l5_scored, home_l5_conceded, home_form,
       away_l5_scored, away_l5_conceded, away_form, rank_diff, form_diff, gd_diff, home_ppg, away_ppg, ppg_diff,
       home_gdpg, away_gdpg, gdpg_diff, weather_season, home_last_rank, away_last_rank, last_rank_diff
FROM features WHERE list_contains({classes}, ftr)"""


TWO_WAY_TRAINING_SET = _build_training_set_sql(["A", "H"])

THREE_WAY_TRAINING_SET = f"""
SELECT * EXCLUDE (weather_season, home_points, away_points, home_wins, away_wins, home_reds, away_reds)
FROM ({_build_training_set_sql(["A", "D", "H"])})"""
