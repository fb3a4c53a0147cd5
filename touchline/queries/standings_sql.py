"""DuckDB reference SQL for the queries in `standings`.

The statements read a `matches` relation and use a brute-force approach, building the full table for every snapshot.
"""

STORED = "matches AS (SELECT * FROM stored_matches)"

SIDES = """
sequenced AS (
  SELECT *, coalesce(kickoff_time, '00:00') AS clock,
         row_number() OVER (PARTITION BY league, season ORDER BY match_date, clock, match_id)::INTEGER AS match_no,
         dense_rank() OVER (PARTITION BY league, season ORDER BY match_date, clock)::INTEGER AS kickoff_no,
         dense_rank() OVER (PARTITION BY league, season ORDER BY match_date)::INTEGER AS day_no,
         count(kickoff_time) OVER (PARTITION BY league, season) > 0 AS timed,
         if(timed, match_no, day_no) AS slot
  FROM matches
), sides AS (
  SELECT *, CASE WHEN ftr = win THEN 3 WHEN ftr = 'D' THEN 1 WHEN ftr IN ('H', 'A') THEN 0 END AS form_points,
         CASE WHEN fthg IS NOT NULL AND ftag IS NOT NULL THEN coalesce(form_points, 1) END AS table_points
  FROM (
    SELECT *, 'home' AS side, 'H' AS win, home_team AS team, away_team AS opponent, fthg AS scored,
           ftag AS conceded, coalesce(hy, 0) AS yellow, coalesce(hr, 0) AS red FROM sequenced
    UNION ALL
    SELECT *, 'away', 'A', away_team, home_team, ftag, fthg, coalesce(ay, 0), coalesce(ar, 0) FROM sequenced
  )
), rosters AS (
  SELECT league, season, team,
         row_number() OVER (PARTITION BY league, season
                            ORDER BY min(match_no) FILTER (side = 'home') NULLS LAST,
                                     min(match_no))::INTEGER AS roster_no,
         count(*) FILTER (side = 'home') AS home_matches, count(*) FILTER (side = 'away') AS away_matches,
         min(match_date) AS first_date
  FROM sides GROUP BY league, season, team
)"""

COUNTERS = "games, wins, points, goals_for, goals_against, yellows, reds"
_GAINS = (
    "1",
    "(table_points = 3)::INTEGER",
    "table_points",
    "scored",
    "conceded",
    "yellow",
    "red",
)
COUNTER_SUMS = ", ".join(
    f"coalesce(sum({increment}) FILTER (table_points IS NOT NULL), 0)::INTEGER AS {name}"
    for increment, name in zip(_GAINS, COUNTERS.split(", "))
)


def build_standings_ctes(snapshot_key: str) -> str:
    """Build the CTEs `tables_by_<snapshot_key>` (per team and snapshot) and `standings_by_<snapshot_key>` (per match)."""
    prior_totals = ", ".join(
        f"coalesce(sum({name}) OVER earlier, 0)::INTEGER AS {name}"
        for name in COUNTERS.split(", ")
    )
    side_columns = ", ".join(
        f"h.{name} AS home_{name}, a.{name} AS away_{name}"
        for name in ("points", "wins", "gd", "games", "yellows", "reds")
    )
    return f"""
tables_by_{snapshot_key} AS (
  SELECT *, goals_for - goals_against AS gd,
         row_number() OVER (PARTITION BY league, season, {snapshot_key}
                            ORDER BY points DESC, gd DESC, wins DESC, goals_for DESC, roster_no)::INTEGER AS table_rank
  FROM (
    SELECT league, season, {snapshot_key}, match_date, team, roster_no, {prior_totals}
    FROM (SELECT DISTINCT league, season, {snapshot_key}, match_date FROM sequenced)
    JOIN rosters USING (league, season)
    LEFT JOIN (SELECT league, season, {snapshot_key}, team, {COUNTER_SUMS} FROM sides GROUP BY ALL)
      USING (league, season, {snapshot_key}, team)
    WINDOW earlier AS (PARTITION BY league, season, team ORDER BY {snapshot_key}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  )
), standings_by_{snapshot_key} AS (
  SELECT m.league, m.season, m.match_id, h.table_rank AS home_rank, a.table_rank AS away_rank, {side_columns}
  FROM sequenced m
  JOIN tables_by_{snapshot_key} h
    ON h.league = m.league AND h.season = m.season AND h.{snapshot_key} = m.{snapshot_key} AND h.team = m.home_team
  JOIN tables_by_{snapshot_key} a
    ON a.league = m.league AND a.season = m.season AND a.{snapshot_key} = m.{snapshot_key} AND a.team = m.away_team
)"""


PREVIOUS_SEASON = """CASE WHEN regexp_full_match(season, '[0-9]{2}-[0-9]{2}')
  THEN printf('%02d-%02d', (season[1:2]::INTEGER + 99) % 100, (season[4:5]::INTEGER + 99) % 100) END"""

WEATHER_SEASON = """CASE WHEN strftime(match_date, '%m%d') BETWEEN '0321' AND '0620' THEN 1
  WHEN strftime(match_date, '%m%d') BETWEEN '0621' AND '0922' THEN 2
  WHEN strftime(match_date, '%m%d') BETWEEN '0923' AND '1220' THEN 3 ELSE 0 END"""

FINALS = """
finals AS (
  SELECT *, goals_for - goals_against AS gd,
         row_number() OVER (PARTITION BY league, season
                            ORDER BY points DESC, gd DESC, goals_for DESC, team)::INTEGER AS final_rank
  FROM (SELECT league, season, team, count(*) AS appearances, coalesce(sum(form_points), 0)::INTEGER AS points,
               coalesce(sum(scored), 0)::INTEGER AS goals_for, coalesce(sum(conceded), 0)::INTEGER AS goals_against
        FROM sides GROUP BY ALL)
)"""

LAST_RANKS = f"""{FINALS}, known_ranks AS (
  SELECT league, season AS previous_season, team, coalesce(final_rank, listed_rank) AS known_rank
  FROM finals FULL JOIN (SELECT league, season, team, min(listed_rank) AS listed_rank FROM prior_ranks GROUP BY ALL)
    USING (league, season, team)
), last_ranks AS (
  SELECT league, season, match_id, previous_season,
         coalesce(max(known_rank) FILTER (side = 'home'), 19) AS home_last_rank,
         coalesce(max(known_rank) FILTER (side = 'away'), 19) AS away_last_rank
  FROM (SELECT *, {PREVIOUS_SEASON} AS previous_season FROM sides)
  LEFT JOIN known_ranks USING (league, previous_season, team) GROUP BY ALL
)"""

STADIUMS = """
stadiums AS (
  SELECT league, team, (row_number() OVER (PARTITION BY league ORDER BY season, match_no) - 1)::INTEGER AS stadium,
         match_id AS first_match_id, home_matches
  FROM (SELECT *, count(*) OVER (PARTITION BY league, team) AS home_matches FROM sides WHERE side = 'home'
        QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY season, match_no) = 1)
)"""

_SERIES = "PARTITION BY league, season, team ORDER BY match_no, side DESC"
RECENT_FORM = """list_avg([r.scored FOR r IN recent]) AS l5_scored,
  list_avg([r.conceded FOR r IN recent]) AS l5_conceded,
  list_sum([r.form_points * (6 - age) FOR r, age IN list_reverse(recent)])::DOUBLE AS form"""
RESULT = "struct_pack(scored, conceded, form_points)"

FROZEN_FORM = f"""
side_form AS (
  SELECT league, season, match_id, side, team,
         coalesce(last_value(if(ftr IS NULL, NULL, l5_scored) IGNORE NULLS) OVER series, 0) AS l5_scored,
         coalesce(last_value(if(ftr IS NULL, NULL, l5_conceded) IGNORE NULLS) OVER series, 0) AS l5_conceded,
         coalesce(last_value(if(ftr IS NULL OR gaps > 0, NULL, form) IGNORE NULLS) OVER series, 0) AS form
  FROM (
    SELECT *, {RECENT_FORM}, len([r FOR r IN recent IF r.form_points IS NULL]) AS gaps
    FROM (SELECT *, list({RESULT}) OVER ({_SERIES} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent FROM sides)
  )
  WINDOW series AS ({_SERIES})
)"""

PLAYED_FORM = f"""
side_form AS (
  SELECT league, season, match_id, side, coalesce(COLUMNS('^(l5_.*|form)$'), 0)
  FROM (
    SELECT *, {RECENT_FORM}
    FROM (SELECT *, [r FOR r IN earlier IF r.form_points IS NOT NULL][-5:] AS recent
          FROM (SELECT *, list({RESULT}) OVER ({_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
                FROM sides))
  )
)"""

MATCH_FORM = """
match_form AS (
  SELECT league, season, match_id,
         h.l5_scored AS home_l5_scored, h.l5_conceded AS home_l5_conceded, h.form AS home_form,
         a.l5_scored AS away_l5_scored, a.l5_conceded AS away_l5_conceded, a.form AS away_form
  FROM side_form h JOIN side_form a USING (league, season, match_id) WHERE h.side = 'home' AND a.side = 'away'
)"""

_WITH_SIDES = f"WITH {STORED}, {SIDES}"
_RESULT_COUNTS = """count(*) AS n_matches, count(*) FILTER (ftr = 'H') AS home_wins,
  count(*) FILTER (ftr = 'D') AS draws, count(*) FILTER (ftr = 'A') AS away_wins"""

MATCH_SEQUENCE = f"""{_WITH_SIDES}
SELECT match_id, league, season,
       CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN match_date + clock::TIME END AS kickoff,
       match_no, timed, slot
FROM sequenced"""

TEAM_MATCH_ROWS = f"""{_WITH_SIDES}
SELECT match_id, side, league, season, match_date, team, opponent, scored AS goals_for, conceded AS goals_against,
       yellow AS yellows, red AS reds, form_points, coalesce(form_points, 0) AS season_points, table_points
FROM sides"""

SEASON_ROSTERS = f"{_WITH_SIDES} SELECT * FROM rosters"

RUNNING_TEAM_TOTALS = f"""{_WITH_SIDES}, {build_standings_ctes("slot")}
SELECT match_id, side, league, season, team, {COUNTERS}
FROM sides JOIN tables_by_slot USING (league, season, slot, team)"""

LEAGUE_TABLE_BY_DAY = f"""{_WITH_SIDES}, {build_standings_ctes("day_no")}
SELECT league, season, match_date AS table_date, team, {COUNTERS}, gd, table_rank FROM tables_by_day_no"""

STANDINGS_BEFORE_MATCH = f"""{_WITH_SIDES}, {build_standings_ctes("slot")}
SELECT * EXCLUDE (league, season) FROM standings_by_slot"""

STANDINGS_AT_KICKOFF = f"""{_WITH_SIDES}, {build_standings_ctes("kickoff_no")}
SELECT * EXCLUDE (league, season) FROM standings_by_kickoff_no"""

STANDINGS_AT_DAY_START = f"""{_WITH_SIDES}, {build_standings_ctes("day_no")}
SELECT * EXCLUDE (league, season) FROM standings_by_day_no"""

RANK_LEAK_REPORT = f"""{_WITH_SIDES}, {build_standings_ctes("slot")}, {build_standings_ctes("kickoff_no")}
SELECT league, season, count(*) AS n_matches, count(*) FILTER (together > 1) AS simultaneous,
       count(*) FILTER (home > 0 OR away > 0) AS leaked, sum(home + away)::BIGINT AS total_shift,
       max(greatest(home, away)) AS max_shift
FROM (
  SELECT league, season, count(*) OVER (PARTITION BY league, season, kickoff_no) AS together,
         abs(s.home_rank - k.home_rank) AS home, abs(s.away_rank - k.away_rank) AS away
  FROM sequenced JOIN standings_by_slot s USING (league, season, match_id)
  JOIN standings_by_kickoff_no k USING (league, season, match_id)
) GROUP BY ALL"""

FINAL_TABLES = f"{_WITH_SIDES}, {FINALS} SELECT * EXCLUDE (appearances) FROM finals"

LAST_SEASON_RANKS = f"""{_WITH_SIDES}, {LAST_RANKS}
SELECT * EXCLUDE (league, season), home_last_rank - away_last_rank AS last_rank_diff FROM last_ranks"""

ROSTER_CHANGES = f"""{_WITH_SIDES}, {FINALS}, seasons AS (
  SELECT DISTINCT league, season, {PREVIOUS_SEASON} AS previous FROM finals
)
SELECT s.league, s.season, team, if(f.season = s.season, 'joined', 'left') AS movement, appearances, final_rank
FROM seasons s JOIN seasons p ON p.league = s.league AND p.season = s.previous
JOIN finals f ON f.league = s.league AND f.season IN (s.season, s.previous)
QUALIFY count(*) OVER (PARTITION BY s.league, s.season, team) = 1"""

ROLLING_GOAL_MEANS = f"{_WITH_SIDES}, {FROZEN_FORM} SELECT match_id, side, team, l5_scored, l5_conceded FROM side_form"

WEIGHTED_FORM = (
    f"{_WITH_SIDES}, {FROZEN_FORM} SELECT match_id, side, team, form FROM side_form"
)

FORM_LAST_FIVE_PLAYED = f"""{_WITH_SIDES}, {PLAYED_FORM}, {MATCH_FORM}
SELECT * EXCLUDE (league, season), home_form - away_form AS form_diff FROM match_form"""

STADIUM_CODES = f"{_WITH_SIDES}, {STADIUMS} SELECT * FROM stadiums"

OUTCOMES_BY_RANK_GAP = f"""{_WITH_SIDES}, {build_standings_ctes("slot")}
SELECT home_rank - away_rank AS rank_diff, {_RESULT_COUNTS},
       avg(if(home_games = 0, 0, home_points / home_games)) AS mean_home_ppg,
       avg(if(away_games = 0, 0, away_points / away_games)) AS mean_away_ppg, avg(home_gd - away_gd) AS mean_gd_diff
FROM matches JOIN standings_by_slot USING (match_id) WHERE ftr IN ('H', 'D', 'A') GROUP BY ALL"""

WEATHER_SEASON_OUTCOMES = f"""
SELECT league, {WEATHER_SEASON} AS weather_season, {_RESULT_COUNTS}, avg(fthg + ftag) AS mean_goals
FROM stored_matches WHERE ftr IN ('H', 'D', 'A') GROUP BY ALL"""
