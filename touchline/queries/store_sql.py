"""DuckDB reference SQL for the queries in `store`."""

from touchline.queries.ingest_sql import MATCH_VALUES, MATCHDAYS
from touchline.queries.standings_sql import LAST_RANKS, PREVIOUS_SEASON, SIDES, STORED

MATCH = "league, season, match_date, home_team, away_team"

DOWNLOADS = """
lines AS (
  SELECT DISTINCT * FROM result_downloads
), latest_lines AS (
  SELECT * FROM lines QUALIFY rank() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, download_id DESC) = 1
)"""


def _build_store_sql(
    rows: str, order_by: str, value_columns: str = MATCH_VALUES
) -> str:
    return f"""
SELECT league, season, row_number() OVER (PARTITION BY league, season ORDER BY {order_by})::INTEGER AS row_no,
       {value_columns}, origin FROM ({rows})"""


REFRESHED = f"""{DOWNLOADS}, changed_seasons AS (
  SELECT league, season
  FROM (SELECT league, season, list_sort(list(struct_pack({MATCH_VALUES}))) AS fresh FROM latest_lines GROUP BY ALL)
  LEFT JOIN (SELECT league, season, list_sort(list(struct_pack({MATCH_VALUES}))) AS kept
             FROM stored_matches GROUP BY ALL) USING (league, season)
  WHERE fresh IS DISTINCT FROM kept
), refreshed_rows AS (
  SELECT *, 'stored' AS origin FROM stored_matches ANTI JOIN changed_seasons USING (league, season)
  UNION ALL BY NAME
  SELECT *, 'download' AS origin FROM latest_lines SEMI JOIN changed_seasons USING (league, season)
), refreshed AS ({_build_store_sql("FROM refreshed_rows", "match_id, line_no")})"""

REFRESH_RESULTS = f"WITH {REFRESHED} SELECT * FROM refreshed"


def build_merged_store_sql(
    base: str, fixtures: str, dedup_order: str, value_columns: str = MATCH_VALUES
) -> str:
    """Build SQL to upsert `fixtures` into `base` (ordered by `place`), keeping a match's first row by `dedup_order`."""
    merged_sql = f"""
  SELECT * FROM {base} ANTI JOIN {fixtures} USING (league, season)
  UNION ALL BY NAME
  SELECT * FROM (
    SELECT * FROM {base} SEMI JOIN {fixtures} USING (league, season) WHERE ftr IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM {fixtures}
  ) QUALIFY row_number() OVER (PARTITION BY {MATCH} ORDER BY {dedup_order}) = 1"""
    return _build_store_sql(merged_sql, "entry_no NULLS FIRST, place", value_columns)


_BASE = "base AS (SELECT *, match_id AS place, 'stored' AS origin FROM stored_matches)"
FIXTURE_WINS = "entry_no DESC NULLS LAST, place DESC"
RESULT_WINS = "place DESC NULLS LAST, entry_no DESC"

UPSERT_FIXTURES = f"WITH {MATCHDAYS}, {_BASE} {build_merged_store_sql('base', 'next_matchday', FIXTURE_WINS)}"

UPSERT_FIXTURES_KEEP_RESULTS = f"WITH {MATCHDAYS}, {_BASE} {build_merged_store_sql('base', 'next_matchday', RESULT_WINS)}"

_EXTRAS = "home_shots, away_shots, hst, ast, hf, af, hc, ac, hxg, axg, avg_h, avg_d, avg_a, max_h, max_d, max_a"

UPDATE_FULL_STORE = f"""
WITH {REFRESHED}, {MATCHDAYS}, base AS (
  SELECT *, match_id AS place FROM refreshed_rows WHERE origin = 'stored'
  UNION ALL BY NAME
  SELECT * FROM (SELECT league, season, {MATCH_VALUES}, origin, line_no AS place FROM refreshed_rows)
  LEFT JOIN (SELECT {MATCH}, {_EXTRAS} FROM stored_matches
             QUALIFY match_id = max(match_id) OVER (PARTITION BY {MATCH})) USING ({MATCH})
  WHERE origin = 'download'
)
{build_merged_store_sql("base", "next_matchday", FIXTURE_WINS, MATCH_VALUES + ", " + _EXTRAS)}"""

REPLAY_STORE_UPDATES = f"""
WITH {MATCHDAYS}, {DOWNLOADS}, {_BASE}, later_feeds AS (
  SELECT * FROM matchdays f WHERE NOT EXISTS (
    SELECT 1 FROM latest_lines d WHERE d.league = f.league AND d.season = f.season AND d.fetched_at > f.fetched_at)
), last_feeds AS (
  SELECT * FROM next_matchday SEMI JOIN later_feeds USING (feed_id)
), survivors AS (
  SELECT * FROM (
    SELECT * FROM base ANTI JOIN latest_lines USING (league, season)
    UNION ALL BY NAME
    SELECT *, line_no AS place, 'download' AS origin FROM latest_lines
  ) ANTI JOIN later_feeds USING ({MATCH})
)
{build_merged_store_sql("survivors", "last_feeds", FIXTURE_WINS)}"""

OPEN_NEW_SEASONS = f"""
WITH {DOWNLOADS}, {STORED}, {SIDES}, {LAST_RANKS}, teams AS (
  SELECT league, season, team, {PREVIOUS_SEASON} AS previous_season, count(*) AS appearances, count(ftr) AS results
  FROM (SELECT *, unnest([home_team, away_team]) AS team FROM latest_lines ANTI JOIN matches USING (league, season))
  GROUP BY ALL
)
SELECT teams.*, coalesce(known_rank, 19) AS last_rank, known_rank IS NULL AS newcomer
FROM teams LEFT JOIN known_ranks USING (league, previous_season, team)"""


def _build_changes_cte(downloads: str) -> str:
    """Build the `changes` CTE, diffing each download against the previous one, or the stored season for the first."""
    return f"""
versions AS (
  SELECT *, dense_rank() OVER (PARTITION BY league, season ORDER BY fetched_at, download_id) AS step FROM {downloads}
), later AS (
  SELECT league, season, step, {MATCH_VALUES} FROM versions
), earlier AS (
  SELECT league, season, step + 1 AS step, {MATCH_VALUES} FROM versions
  UNION ALL SELECT league, season, 1, {MATCH_VALUES} FROM stored_matches
), changes AS (
  SELECT download_id, league, season, fetched_at, n_lines, coalesce(gained, 0) AS lines_added,
         coalesce(lost, 0) AS lines_removed, lines_added + lines_removed > 0 AS changed,
         results, results - coalesce(old_results, 0) AS new_results
  FROM (SELECT download_id, league, season, fetched_at, step, count(*) AS n_lines, count(ftr) AS results
        FROM versions GROUP BY ALL)
  NATURAL LEFT JOIN (SELECT league, season, step, count(*) AS gained
                     FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL)
  NATURAL LEFT JOIN (SELECT league, season, step, count(*) AS lost
                     FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL)
  NATURAL LEFT JOIN (SELECT league, season, step, count(ftr) AS old_results FROM earlier GROUP BY ALL)
)"""


DOWNLOAD_CHANGE_LOG = (
    f"WITH {DOWNLOADS}, {_build_changes_cte('lines')} SELECT * FROM changes"
)

REFRESH_REPORT = f"""
WITH {DOWNLOADS}, {_build_changes_cte("latest_lines")}
SELECT league, season, fetched_at, * EXCLUDE (league, season, fetched_at) FROM changes"""

RESULT_DIFFERENCES = f"""
WITH {DOWNLOADS}, kept AS (
  SELECT {MATCH}, arg_max(struct_pack({MATCH_VALUES}), match_id) AS o
  FROM stored_matches SEMI JOIN latest_lines USING (league, season) GROUP BY ALL
), fresh AS (
  SELECT {MATCH}, arg_max(struct_pack({MATCH_VALUES}), line_no) AS n FROM latest_lines GROUP BY ALL
)
SELECT {MATCH}, CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed'
                     WHEN o.ftr IS NULL AND n.ftr IS NOT NULL THEN 'played' ELSE 'amended' END AS difference,
       o.fthg AS old_fthg, o.ftag AS old_ftag, o.ftr AS old_ftr,
       n.fthg AS new_fthg, n.ftag AS new_ftag, n.ftr AS new_ftr
FROM kept FULL JOIN fresh USING ({MATCH}) WHERE o IS DISTINCT FROM n"""

VALIDATE_STORED_MATCHES = """
SELECT * FROM (
  SELECT match_id, unnest([
    CASE WHEN ftr NOT IN ('H', 'D', 'A') THEN 'unknown_result' END,
    CASE WHEN ftr IS NULL AND (fthg IS NOT NULL OR ftag IS NOT NULL) THEN 'goals_without_result' END,
    CASE WHEN ftr IS NOT NULL AND (fthg IS NULL OR ftag IS NULL) THEN 'result_without_goals' END,
    CASE WHEN ftr IN ('H', 'D', 'A') AND ftr <> ['A', 'D', 'H'][2 + sign(fthg - ftag)] THEN 'result_against_goals' END,
    CASE WHEN home_team = away_team THEN 'same_team' END,
    CASE WHEN match_id IN (
      SELECT m.match_id FROM stored_matches m JOIN stored_matches o USING (league, match_date)
      WHERE o.match_id <> m.match_id AND list_has_any([m.home_team, m.away_team], [o.home_team, o.away_team])
    ) THEN 'team_twice_on_date' END
  ]) AS issue, league, season FROM stored_matches
) WHERE issue IS NOT NULL"""

DEDUPE_MATCHES = f"""
SELECT match_id, league, season, {MATCH_VALUES}, count(*) OVER same AS copies,
       count(DISTINCT struct_pack(fthg, ftag, ftr)) OVER same AS score_versions
FROM stored_matches WINDOW same AS (PARTITION BY {MATCH}) QUALIFY match_id = max(match_id) OVER same"""

UNPLAYED_MATCHES = """
SELECT *, CASE WHEN replay_date IS NOT NULL THEN 'replayed' WHEN last_result_date > match_date THEN 'overdue'
               ELSE 'upcoming' END AS kind
FROM (
  SELECT u.match_id, u.league, u.season, u.match_date, u.home_team, u.away_team,
         min(r.match_date) FILTER (r.home_team = u.home_team AND r.away_team = u.away_team
                                   AND r.match_date >= u.match_date) AS replay_date,
         max(r.match_date) AS last_result_date
  FROM stored_matches u LEFT JOIN stored_matches r ON r.league = u.league AND r.season = u.season AND r.ftr IS NOT NULL
  WHERE u.ftr IS NULL GROUP BY ALL
)"""
