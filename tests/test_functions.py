"""Edge-case tests for scalar column expressions."""

from __future__ import annotations

import csv
from datetime import date, datetime
from random import Random

import pyarrow as pa

from touchline.functions import dates, probabilities


def apply(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def assert_expression_results(spark, expression, cases):
    assert apply(spark, expression, x=list(cases)) == list(cases.values())


def test_parse_match_date(spark):
    valid_cases = {
        "07/08/2026": date(2026, 8, 7),
        "7/8/17": date(2017, 8, 7),
        "1/1/69": date(1969, 1, 1),
    }
    valid_cases |= {"31/12/68": date(2068, 12, 31), "29/2/00": date(2000, 2, 29)}
    invalid_inputs = [
        "29/02/2023",
        "1/13/2024",
        "1/1/024",
        "1/1/0000",
        " 1/1/24",
        "1/1/24\n",
        "2024-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark, dates.parse_match_date("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_previous_season(spark):
    valid_cases = {
        "17-18": "16-17",
        "10-11": "09-10",
        "00-01": "99-00",
        "99-00": "98-99",
    }
    assert_expression_results(
        spark,
        dates.previous_season("x"),
        valid_cases | dict.fromkeys(["2024", "ab-cd", "1-2", "17-18\n"]),
    )


def test_weather_season_boundaries(spark):
    days = [(3, 20), (3, 21), (6, 20), (6, 21), (9, 22), (9, 23), (12, 20), (12, 21)]
    assert_expression_results(
        spark,
        dates.weather_season("x"),
        dict(zip((date(2024, *day) for day in days), [0, 1, 1, 2, 2, 3, 3, 0])),
    )


def test_kickoff_timestamp(spark):
    cases = {
        "20:15": datetime(2024, 9, 29, 20, 15),
        None: datetime(2024, 9, 29),
        "24:00": None,
        "9:00": None,
    }
    assert_expression_results(
        spark, dates.kickoff_timestamp("DATE '2024-09-29'", "x"), cases
    )


def test_local_time_follows_daylight_saving(spark):
    cases = {
        "2024-03-31T00:59:00Z": "01:59",
        "2024-03-31T01:00:00Z": "03:00",
        "2024-10-27T01:00:00Z": "02:00",
    }
    assert_expression_results(
        spark, dates.format_local_time("timestamp(x)", "Europe/Paris"), cases
    )


def test_rounded_percentages_sum_to_100(spark):
    cases = {
        (0.5, 0.3, 0.2): [50.0, 30.0, 20.0],
        (0.3333, 0.3333, 0.3334): [33.4, 33.3, 33.3],
        (0.1012, 0.4494, 0.4494): [10.1, 45.0, 44.9],
        (0.2006, 0.4997, 0.2997): [20.1, 49.9, 30.0],
        (0.1234, 0.2234, 0.6532): [12.3, 22.3, 65.4],
        (1.0, 1.0, 1.0): [-100.0, 100.0, 100.0],
    }
    df = spark.createDataFrame(
        list(cases), "p_home double, p_draw double, p_away double"
    )
    percentages_df = df.withColumns(probabilities.rounded_percentages()).select(
        "pct_home", "pct_draw", "pct_away"
    )
    assert [list(row) for row in percentages_df.collect()] == list(cases.values())


def test_two_way_line_pads_percentages_without_adjusting_sum(spark):
    columns = {
        "home_team": ["100% A"],
        "away_team": ["B"],
        "p_home": [0.05],
        "p_away": [0.9],
    }
    assert apply(spark, probabilities.two_way_line(), **columns) == [
        "100% A:  5.0% - B: 90.0%"
    ]
