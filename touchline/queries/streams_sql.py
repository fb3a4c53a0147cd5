"""DuckDB reference SQL for the output of the queries in `streams` once all input has been processed."""

from touchline.queries.evaluation_sql import EVERY_REVISION, SCORED
from touchline.queries.ingest_sql import LOAD_SEASON_FILES, MATCH_VALUES
from touchline.queries.standings_sql import (
    COUNTER_SUMS,
    RECENT_FORM,
    RESULT,
    SIDES,
    STORED,
)
from touchline.queries.store_sql import (
    DEDUPE_MATCHES,
    DOWNLOADS,
    UPSERT_FIXTURES_KEEP_RESULTS,
)

STREAM_SEASON_FILES = LOAD_SEASON_FILES

STREAM_FIXTURE_UPSERTS = UPSERT_FIXTURES_KEEP_RESULTS

STREAM_REFRESH_RESULTS = f"""
WITH {DOWNLOADS}
SELECT league, season, row_number() OVER (PARTITION BY league, season ORDER BY line_no, match_id)::INTEGER AS row_no,
       {MATCH_VALUES}, download_id
FROM (FROM latest_lines UNION ALL BY NAME FROM stored_matches ANTI JOIN latest_lines USING (league, season))"""

STREAM_LEAGUE_TABLES = f"""
WITH matches AS ({DEDUPE_MATCHES}), {SIDES}
SELECT *, goals_for - goals_against AS gd,
       row_number() OVER (PARTITION BY league, season
                          ORDER BY points DESC, gd DESC, wins DESC, goals_for DESC, team)::INTEGER AS table_rank
FROM (SELECT league, season, team, {COUNTER_SUMS} FROM sides GROUP BY ALL)"""

STREAM_TEAM_FORM = f"""
WITH {STORED}, {SIDES}
SELECT league, season, team, played, last_date, coalesce(COLUMNS('^(l5_.*|form)$'), 0)
FROM (
  SELECT *, {RECENT_FORM}
  FROM (SELECT league, season, team, count(*) AS played, max(match_date) AS last_date,
               list({RESULT} ORDER BY match_no, side DESC)[-5:] AS recent
        FROM sides WHERE form_points IS NOT NULL GROUP BY league, season, team)
)"""

STREAM_WEEKLY_FORECAST_LOSS = f"""
WITH {EVERY_REVISION}, {SCORED}
SELECT model_name, ways, date_trunc('week', timezone('UTC', issued_at))::DATE AS week_start, count(*) AS n,
       avg(correct::INTEGER) AS accuracy, avg(loss) AS log_loss
FROM scored GROUP BY ALL"""

STREAM_SETTLE_FORECASTS = f"""
WITH {EVERY_REVISION}, {SCORED}
SELECT forecast_id, match_id, model_name, ways, league,
       (match_date - timezone('UTC', issued_at)::DATE)::INTEGER AS lead_days, ftr, predicted, correct, p_true
FROM scored WHERE lead_days BETWEEN 0 AND 7"""
