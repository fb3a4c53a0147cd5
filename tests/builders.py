"""Builders for test input rows, with defaults for the fields a test does not set."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.schema import EXTRA_COLUMNS
from touchline.sources.tables import SCHEMAS, create_empty_table

HEADER = "Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,HY,AY,HR,AR"

_ARROW_TYPES_BY_SQL_TYPE = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EXTRA_COLUMNS_DDL = "".join(
    f", {name} {sql_type}" for name, sql_type in EXTRA_COLUMNS.items()
)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (
        field.split()
        for field in (
            SCHEMAS[name] + _EXTRA_COLUMNS_DDL * (name == "stored_matches")
        ).split(",")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            [
                (column, _ARROW_TYPES_BY_SQL_TYPE[sql_type])
                for column, sql_type in fields
            ]
        ),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    table = make_arrow_table(name, rows)
    return (
        spark.createDataFrame(table) if len(table) else create_empty_table(spark, name)
    )


def append_to_table(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append `rows` to the table `name` in `folder` as a new Parquet part file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write and then rename, so that a running stream never reads a partially written file.
    pq.write_table(make_arrow_table(name, rows), folder / "landing")
    (folder / "landing").rename(part_path)


def day(day_number: int) -> date:
    return date(2024, 8, 1) + timedelta(days=day_number - 1)


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 9, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_match(
    home: str,
    away: str,
    score: str | None = None,
    on: int = 1,
    at: str | None = None,
    **overrides,
) -> dict:
    """Build a match row for league L, season 24-25, on day `on` of August. A score such as "2-1" marks it as played."""
    row = {"league": "L", "season": "24-25", "match_date": day(on), "kickoff_time": at}
    row |= {"home_team": home, "away_team": away}
    if score:
        home_goals, away_goals = map(int, score.split("-"))
        result = (
            "H" if home_goals > away_goals else "A" if home_goals < away_goals else "D"
        )
        row |= {"fthg": home_goals, "ftag": away_goals, "ftr": result}
    return row | overrides


def add_row_ids(rows: Iterable[dict], id_column: str = "match_id") -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def make_stored_matches_df(spark: SparkSession, *matches: dict) -> DataFrame:
    return make_df(spark, "stored_matches", add_row_ids(matches))


def make_download_rows(
    download_id: int, fetched_hour: int, *matches: dict
) -> list[dict]:
    metadata = {
        "download_id": download_id,
        "fetched_at": timestamp_at_hour(fetched_hour),
    }
    return [
        metadata | {"line_no": line_no} | row for line_no, row in enumerate(matches, 2)
    ]


def make_feed_entry(
    home: str | None, away: str | None, on: int = 1, at: str = "18:00"
) -> dict:
    return {
        "utcDate": f"{day(on)}T{at}:00Z",
        "homeTeam": {"name": home},
        "awayTeam": {"name": away},
    }


def make_feed(feed_id: int, fetched_hour: int, *entries: object, **overrides) -> dict:
    row = {
        "feed_id": feed_id,
        "league": "L",
        "season": "24-25",
        "fetched_at": timestamp_at_hour(fetched_hour),
        "http_status": 200,
    }
    return row | {"json_text": json.dumps({"matches": entries})} | overrides


def make_season_file(
    file_id: int, landed_hour: int, *lines: str, season: str = "24-25", **overrides
) -> dict:
    row = {
        "file_id": file_id,
        "league": "L",
        "file_name": f"Results{season}.csv",
        "landed_at": timestamp_at_hour(landed_hour),
    }
    return row | {"csv_text": "\n".join(lines) + "\n"} | overrides


def values(df: DataFrame, *columns: str, by: Sequence[str] | None = None) -> list:
    """Collect `columns` as tuples (scalars for a single column), sorted on `by` if given, otherwise on `columns`."""
    rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
