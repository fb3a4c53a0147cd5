"""DuckDB reference SQL for the model-independent columns of the forecast queries."""

from touchline.queries.features_sql import build_features_cte
from touchline.queries.ingest_sql import MATCHDAYS
from touchline.queries.store_sql import (
    FIXTURE_WINS,
    REFRESHED,
    UPSERT_FIXTURES_KEEP_RESULTS,
    build_merged_store_sql,
)

MATCHDAY_FIXTURES = f"""
WITH {REFRESHED}, {MATCHDAYS}, base AS (
  SELECT * RENAME (row_no AS place) FROM refreshed
), matches AS (
  SELECT *, row_no AS match_id FROM ({build_merged_store_sql("base", "next_matchday", FIXTURE_WINS)})
), {build_features_cte()}
SELECT league, season, match_id AS row_no, match_date, kickoff_time, home_team, away_team, home_rank, away_rank,
       home_points, away_points, home_last_rank, away_last_rank, home_form, away_form
FROM features WHERE ftr IS NULL"""

STREAMED_FIXTURES = f"""
WITH matches AS (SELECT *, row_no AS match_id FROM ({UPSERT_FIXTURES_KEEP_RESULTS})), {build_features_cte()}
SELECT league, season, match_date, kickoff_time, home_team, away_team, home_rank, away_rank, form_diff, ppg_diff
FROM features SEMI JOIN (FROM matches WHERE origin = 'feed') USING (league, season, match_id)"""
