"""Expressions for dates, kickoff times and season labels, all independent of the session time zone.

The functions take column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kickoff times sort as strings, and a missing time is treated as midnight.
KICKOFF_TIME_SQL = "coalesce(kickoff_time, '00:00')"
MATCH_ORDER = ["match_date", KICKOFF_TIME_SQL, "match_id"]

# Inclusive date ranges, as month * 100 + day, for spring (1), summer (2) and autumn (3). Winter is 0.
WEATHER_SEASONS = {1: (321, 620), 2: (621, 922), 3: (923, 1220)}
# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69

_DAY_FIRST_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)(\d{2}|\d{4})\z"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_UTC_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\dZ\z"
)


def parse_match_date(text: str) -> Column:
    """Parse a day/month/year date with a two- or four-digit year, returning null if it is invalid."""
    day, month, year = (f"split_part({text}, '/', {part})" for part in (1, 2, 3))
    century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} >= '{CENTURY_PIVOT}' THEN '19' ELSE '20' END"
    parsed = f"try_cast(concat({century}, {year}, '-', {month}, '-', {day}) AS date)"
    return F.expr(f"IF({text} RLIKE r'{_DAY_FIRST_DATE_PATTERN}', {parsed}, NULL)")


def parse_utc_timestamp(text: str) -> Column:
    """Parse a YYYY-MM-DDTHH:MM:SSZ timestamp, returning null if it is invalid."""
    return F.expr(
        f"IF({text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ltz), NULL)"
    )


def kickoff_timestamp(date: str = "match_date", time: str = "kickoff_time") -> Column:
    """Combine a date and HH:MM time into a timestamp_ntz. A missing time gives midnight; a malformed one gives null."""
    time_sql = f"coalesce({time}, '00:00')"
    since_midnight = (
        f"make_dt_interval(0, int(left({time_sql}, 2)), int(right({time_sql}, 2)))"
    )
    return F.expr(
        rf"IF({time_sql} RLIKE r'^{_HOUR_MINUTE_PATTERN}\z', cast({date} AS timestamp_ntz) + {since_midnight}, NULL)"
    )


def to_local_timestamp(timestamp: str, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `zone`."""
    utc_ts = F.expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return (
        utc_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    )


def to_local_date(timestamp: str, zone: str = "UTC") -> Column:
    """Return the timestamp's local date in `zone`."""
    return to_local_timestamp(timestamp, zone).cast("date")


def format_local_time(timestamp: str, zone: str = "UTC") -> Column:
    """Format the timestamp as HH:MM in `zone`."""
    local_ts = to_local_timestamp(timestamp, zone)
    return F.format_string("%02d:%02d", F.hour(local_ts), F.minute(local_ts))


def shift_season(season: str, years: int) -> Column:
    """Shift an NN-NN season label by `years`, wrapping at the century. Return null for any other format."""
    start_year, end_year = (
        f"pmod(int({side}({season}, 2)) + {years}, 100)" for side in ("left", "right")
    )
    return F.expr(
        rf"IF({season} RLIKE r'^\d\d-\d\d\z', format_string('%02d-%02d', {start_year}, {end_year}), NULL)"
    )


def previous_season(season: str = "season") -> Column:
    """Return the previous season's label (e.g. 23-24 for 24-25), or null if the format is not NN-NN."""
    return shift_season(season, -1)


def weather_season(date: str = "match_date") -> Column:
    """Encode the date's season as 0 (winter), 1 (spring), 2 (summer) or 3 (autumn)."""
    when_clauses = " ".join(
        f"WHEN month({date}) * 100 + day({date}) BETWEEN {start} AND {end} THEN {code}"
        for code, (start, end) in WEATHER_SEASONS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 0 END")
