"""DuckDB reference SQL for the queries in `ingest`."""

MATCH_VALUES = "match_date, kickoff_time, home_team, away_team, fthg, ftag, ftr, hthg, htag, htr, hy, ay, hr, ar"


def _build_cell_expr(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _count(name: str) -> str:
    return rf"try_cast(regexp_extract({_build_cell_expr(name)}, '^([0-9]{{1,9}})(\.0)?$', 1) AS INTEGER) AS {name.lower()}"


FILE_LINES = rf"""
file_texts AS (
  SELECT *, nullif(regexp_extract(file_name, '^Results(.+)\.csv$', 1), '') AS season,
         string_split_regex(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n') AS texts
  FROM season_files
), split_lines AS (
  SELECT file_id, line_no::INTEGER AS line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
  FROM (SELECT file_id, len(texts) AS n, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM file_texts)
  WHERE line_no = 1 OR line_no < n OR line <> ''
), headers AS (
  SELECT f.* EXCLUDE (csv_text, texts), cells AS header,
         [name FOR name IN ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HTHG', 'HTAG', 'HTR',
                            'HY', 'AY', 'HR', 'AR'] IF NOT list_contains(cells, name)] AS absent,
         len(absent) AS missing
  FROM file_texts f JOIN split_lines USING (file_id) WHERE line_no = 1
), verdicts AS (
  SELECT *, CASE WHEN season IS NULL THEN 'ignored' WHEN missing > 0 THEN 'rejected'
                 WHEN row_number() OVER (PARTITION BY league, season, missing
                                         ORDER BY landed_at DESC, file_id DESC) > 1 THEN 'superseded'
                 ELSE 'loaded' END AS verdict
  FROM headers
), file_lines AS (
  SELECT league, season, line_no, file_id, verdict, line,
         regexp_extract({_build_cell_expr("Date")}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{2}}|[0-9]{{4}})$',
                        ['d', 'm', 'y']) AS parts,
         try_cast(CASE WHEN len(parts['y']) <> 2 THEN '' WHEN parts['y'] >= '69' THEN '19' ELSE '20' END
                  || nullif(parts['y'], '0000') || '-' || parts['m'] || '-' || parts['d'] AS DATE) AS match_date,
         {_build_cell_expr("Time")} AS kickoff_time, {_build_cell_expr("HomeTeam")} AS home_team, {_build_cell_expr("AwayTeam")} AS away_team,
         {_build_cell_expr("FTR")} AS ftr, {_build_cell_expr("HTR")} AS htr,
         {", ".join(map(_count, ["FTHG", "FTAG", "HTHG", "HTAG", "HY", "AY", "HR", "AR"]))},
         match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AS good
  FROM verdicts JOIN split_lines USING (file_id)
  WHERE line_no > 1 AND verdict IN ('loaded', 'superseded')
), loaded AS (
  SELECT league, season, line_no, file_id, {MATCH_VALUES} FROM file_lines WHERE good AND verdict = 'loaded'
)"""

LOAD_SEASON_FILES = f"WITH {FILE_LINES} SELECT * FROM loaded"

LOAD_STATISTICS_AND_ODDS = rf"""
WITH {FILE_LINES}, all_cells AS (
  SELECT league, season, line_no, file_id, match_date, home_team, away_team,
         unnest(cells) AS value_text, generate_subscripts(cells, 1) AS place
  FROM loaded JOIN split_lines USING (file_id, line_no)
), names AS (
  SELECT file_id, column_name, min(place) AS place
  FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headers)
  WHERE column_name NOT IN ('', 'Date', 'Time', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HTHG', 'HTAG', 'HTR',
                            'HY', 'AY', 'HR', 'AR')
  GROUP BY ALL
)
SELECT all_cells.* EXCLUDE (value_text, place), column_name, value_text,
       try_cast(regexp_extract(value_text, '^-?[0-9]{{1,9}}(\.[0-9]+)?$') AS DOUBLE) AS value_number
FROM all_cells JOIN names USING (file_id, place) WHERE value_text <> ''"""

SEASON_FILE_AUDIT = f"""
WITH {FILE_LINES}, counts AS (
  SELECT file_id, list_contains(any_value(header), 'Time') AS has_time,
         count(*) FILTER (good) AS good_lines,
         count(*) FILTER (NOT good AND trim(line, ',') <> '') AS bad_lines,
         count(*) FILTER (trim(line, ',') = '') AS blank_lines
  FROM verdicts v LEFT JOIN file_lines USING (file_id)
  WHERE v.verdict IN ('loaded', 'superseded') GROUP BY file_id
)
SELECT file_id, league, file_name, verdict, if(verdict = 'ignored', NULL, missing)::INTEGER AS missing_columns,
       has_time, good_lines, bad_lines, blank_lines
FROM verdicts LEFT JOIN counts USING (file_id)"""

SEASON_FILE_REJECTS = f"""
WITH {FILE_LINES}
SELECT file_id, league, season, NULL::INTEGER AS line_no,
       if(season IS NULL, 'not a season file', 'missing ' || array_to_string(absent, ', ')) AS reason, file_name AS text
FROM verdicts WHERE verdict IN ('ignored', 'rejected')
UNION ALL
SELECT file_id, league, season, line_no, if(match_date IS NULL, 'no real date', 'missing team'), line
FROM file_lines WHERE verdict = 'loaded' AND NOT good AND trim(line, ',') <> ''"""

ANNOUNCED = """
bodies AS (
  SELECT *, if(json_valid(json_text), json_text, 'null')::JSON AS body FROM (SELECT DISTINCT * FROM fixture_feeds)
), feeds AS (
  SELECT feed_id, league, season, fetched_at, json_extract(body, '$.matches[*]') AS entries,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN json_type(body) <> 'OBJECT' THEN 'unreadable'
              WHEN len(entries) > 0 THEN 'filled' ELSE 'empty' END AS state
  FROM bodies
), entries AS (
  SELECT feed_id, league, season, fetched_at, entry_no::INTEGER AS entry_no, entry ->> '$.utcDate' AS utc_text,
         entry ->> '$.homeTeam.name' AS home_name, entry ->> '$.awayTeam.name' AS away_name,
         try_strptime(utc_text, '%Y-%m-%dT%H:%M:%SZ') AS utc
  FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM feeds WHERE state = 'filled')
), announced AS (
  SELECT *, utc::DATE AS match_date, strftime(utc, '%H:%M') AS kickoff_time, timezone('UTC', utc) AS kickoff_utc
  FROM entries
  WHERE strftime(utc, '%Y-%m-%dT%H:%M:%SZ') = utc_text AND home_name IS NOT NULL AND away_name IS NOT NULL
)"""

_ALIASES = """
aliases AS (
  SELECT league, feed_name, arg_max(team, alias_id) AS team FROM team_aliases GROUP BY ALL
)"""

MATCHDAYS = f"""{ANNOUNCED}, {_ALIASES}, matchdays AS (
  SELECT e.league, season, entry_no, feed_id, fetched_at, match_date, kickoff_time,
         coalesce(h.team, home_name) AS home_team, coalesce(a.team, away_name) AS away_team
  FROM announced e
  LEFT JOIN aliases h ON h.league = e.league AND h.feed_name = home_name
  LEFT JOIN aliases a ON a.league = e.league AND a.feed_name = away_name
  WHERE entry_no <= 9
), next_matchday AS (
  SELECT * FROM matchdays QUALIFY rank() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, feed_id DESC) = 1
)"""

FLATTEN_FIXTURE_FEEDS = f"""
WITH {ANNOUNCED}
SELECT feed_id, entry_no, league, season, fetched_at, match_date, kickoff_time, home_name, away_name FROM announced"""

FIXTURE_FEED_REJECTS = f"""
WITH {ANNOUNCED}
SELECT feed_id, league, season, fetched_at, NULL::INTEGER AS entry_no, state AS reason
FROM feeds WHERE state <> 'filled'
UNION ALL
SELECT feed_id, league, season, fetched_at, entry_no,
       if(strftime(utc, '%Y-%m-%dT%H:%M:%SZ') = utc_text, 'missing team', 'no real date')
FROM entries ANTI JOIN announced USING (feed_id, entry_no)"""

NEXT_MATCHDAY_FIXTURES = (
    f"WITH {MATCHDAYS} SELECT * EXCLUDE (fetched_at) FROM next_matchday"
)

FIXTURES_IN_LOCAL_TIME = f"""
WITH {ANNOUNCED}
SELECT DISTINCT league, season, home_name, away_name, kickoff_utc, paris::DATE AS local_date,
       strftime(paris, '%H:%M') AS local_time, date_diff('minute', utc, paris)::INTEGER AS offset_minutes,
       paris::DATE <> match_date AS date_shifted
FROM (SELECT *, timezone('Europe/Paris', kickoff_utc) AS paris FROM announced)"""

FEED_HEALTH_BY_DAY = f"""
WITH {ANNOUNCED}
SELECT league, timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS feeds,
       count(*) FILTER (state = 'failed') AS failed_feeds, count(*) FILTER (state = 'unreadable') AS unreadable_feeds,
       count(*) FILTER (state = 'empty') AS empty_feeds, count(*) FILTER (state = 'filled') AS filled_feeds,
       sum(if(state = 'filled', len(entries), 0))::BIGINT AS entries
FROM feeds GROUP BY ALL"""

UNMAPPED_FEED_NAMES = f"""
WITH {ANNOUNCED}, {_ALIASES}, names AS (
  SELECT league, feed_name, coalesce(team, feed_name) AS mapped_name, team IS NOT NULL AS has_alias,
         count(DISTINCT feed_id) AS feeds, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM (SELECT *, unnest([home_name, away_name]) AS feed_name FROM announced)
  LEFT JOIN aliases USING (league, feed_name) GROUP BY ALL
)
SELECT * FROM names ANTI JOIN (
  SELECT league, unnest([home_team, away_team]) AS mapped_name FROM stored_matches WHERE ftr IS NOT NULL
) USING (league, mapped_name)"""

RESOLVE_ALIAS_CHAINS = f"""
WITH RECURSIVE {_ALIASES}, walks AS (
  SELECT league, feed_name, feed_name AS reached, [feed_name] AS seen, false AS circular FROM aliases
  UNION ALL
  SELECT w.league, w.feed_name, a.team, list_append(seen, a.team), list_contains(seen, a.team)
  FROM walks w JOIN aliases a ON a.league = w.league AND a.feed_name = w.reached
  WHERE a.team <> a.feed_name AND NOT circular
)
SELECT league, feed_name, team AS direct_team, if(circular, NULL, reached) AS final_team,
       if(circular, NULL, len(seen) - 1)::INTEGER AS hops, circular
FROM walks JOIN aliases USING (league, feed_name)
QUALIFY row_number() OVER (PARTITION BY league, feed_name ORDER BY len(seen) DESC) = 1"""

RESCHEDULED_FIXTURES = f"""
WITH {ANNOUNCED}, listings AS (
  SELECT feed_id, league, season, home_name, away_name, fetched_at, arg_max(kickoff_utc, entry_no) AS new_kickoff
  FROM announced GROUP BY ALL
)
SELECT feed_id, league, season, home_name, away_name,
       lag(new_kickoff) OVER (PARTITION BY league, season, home_name, away_name
                              ORDER BY fetched_at, feed_id) AS old_kickoff,
       new_kickoff, timezone('UTC', old_kickoff)::DATE <> timezone('UTC', new_kickoff)::DATE AS date_changed
FROM listings QUALIFY old_kickoff <> new_kickoff"""
