"""Tests for standings, team form and the feature table, using seasons small enough to verify by hand."""

from __future__ import annotations

import csv
from random import Random

import pytest

from tests.builders import (
    append_to_table,
    make_match,
    add_row_ids,
    make_stored_matches_df,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.messy_tables import random_match
from touchline.functions.dates import previous_season
from touchline.operators.features import build_features
from touchline.operators.form import team_form
from touchline.operators.ordering import SLICE_ROWS_SETTING
from touchline.operators.standings import compute_match_standings
from touchline.operators.teams import compute_final_ranks
from touchline.queries import standings, standings_sql
from touchline.schema import FEATURE_COLUMNS
from touchline.sources.tables import read_table

SEASON = [
    make_match("P", "Q", "0-2", 10, "18:00"),
    make_match("R", "S", "1-1", 10, "18:00"),
    make_match("Q", "R", "0-3", 17, "15:00"),
    make_match("S", "P", "0-1", 17, "20:00"),
    make_match("S", "Q", "4-0", 24, "15:00"),
    make_match("P", "R", None, 24, "20:00"),
]
DAILY_RANKS = [(1, 3), (2, 4), (1, 2), (3, 4), (4, 2), (3, 1)]


def collect_ranks(matches_df, snapshot="row"):
    return values(
        compute_match_standings(matches_df, snapshot),
        "home_rank",
        "away_rank",
        by=["match_id"],
    )


@pytest.mark.parametrize(
    "snapshot, expected",
    [
        ("row", [(1, 3), (2, 3), (1, 2), (3, 4), (4, 2), (3, 2)]),
        ("kickoff", [(1, 3), (2, 4), (1, 2), (3, 4), (4, 2), (3, 2)]),
        ("day", DAILY_RANKS),
    ],
)
def test_ranks_for_each_snapshot_granularity(spark, snapshot, expected):
    assert collect_ranks(make_stored_matches_df(spark, *SEASON), snapshot) == expected


def test_season_without_kickoff_times_is_ranked_daily(spark):
    assert (
        collect_ranks(
            make_stored_matches_df(
                spark, *(row | {"kickoff_time": None} for row in SEASON)
            )
        )
        == DAILY_RANKS
    )


def test_wins_break_ties_in_pre_match_ranks_but_not_final_ranks(spark):
    win_and_loss = [make_match("X", "A", "1-0", 1), make_match("X", "B", "0-1", 2)]
    draws = [
        make_match("Y", opponent, "2-2", day) for day, opponent in enumerate("CDE", 1)
    ]
    matches_df = make_stored_matches_df(
        spark, *win_and_loss, *draws, make_match("X", "Y", None, 9)
    )
    assert collect_ranks(matches_df)[-1] == (2, 3)
    assert values(compute_final_ranks(matches_df), "team", by=["final_rank"])[:3] == [
        "B",
        "Y",
        "X",
    ]


@pytest.mark.parametrize("rows_per_task", [100_000, 300])
def test_large_league_standings_match_sql(spark, configure, tmp_path, rows_per_task):
    configure(SLICE_ROWS_SETTING, rows_per_task)
    rng = Random(4)
    teams = [f"team {n}" for n in range(150)]
    append_to_table(
        tmp_path,
        "stored_matches",
        add_row_ids(random_match(rng, "L", "24-25", teams) for _ in range(1_200)),
    )
    expected = run_sql(standings_sql.STANDINGS_BEFORE_MATCH, tmp_path)
    assert_same_rows(standings.standings_before_match(spark, str(tmp_path)), expected)


def test_team_form_handles_unplayed_matches(spark):
    scores = ["2-0", "1-1", "0-3", None, "4-1", "1-0", "2-2", "0-1", "3-0", "0-0", None]
    matches_df = make_stored_matches_df(
        spark,
        *(
            make_match("T", f"rival {day}", score, day)
            for day, score in enumerate(scores, 1)
        ),
    )

    def collect_form(column, **options):
        return values(
            team_form(matches_df, **options).filter("team = 'T'"),
            column,
            by=["match_id"],
        )

    assert collect_form("l5_scored") == [0, 2, 1.5, 1.5, 1, 1.75, 1.5, 1.75, 1.75, 2, 2]
    assert collect_form("l5_conceded") == pytest.approx(
        [0, 0, 0.5, 0.5, 4 / 3, 1.25, 1.25, 1.5, 1, 0.8, 0.8]
    )
    assert collect_form("form") == [0, 15, 17, 17, 17, 17, 17, 17, 17, 27, 27]
    assert collect_form("form", unplayed="skip") == [
        0,
        15,
        17,
        13,
        13,
        24,
        32,
        27,
        19,
        27,
        22,
    ]
    assert collect_form("form", unplayed="skip", weights=[1]) == [
        0,
        3,
        1,
        0,
        0,
        3,
        3,
        1,
        0,
        3,
        1,
    ]


def test_features_do_not_leak_current_future_or_other_league_results(spark):
    modified_matches = [
        *SEASON[:2],
        make_match("Q", "R", "5-0", 17, "15:00", hy=4),
        *SEASON[3:],
    ]
    features_df = build_features(
        make_stored_matches_df(
            spark, *SEASON, *(row | {"league": "M"} for row in modified_matches)
        )
    )
    rows = values(features_df, *FEATURE_COLUMNS, by=["match_id"])
    assert rows[:3] == rows[6:9]
    assert rows[4] != rows[10]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="lacks the required columns: ftr, hy"):
        build_features(make_stored_matches_df(spark, *SEASON).drop("ftr", "hy"))


def test_standings_shuffle_once_and_features_avoid_python_udfs(
    spark, messy_dir, capsys
):
    matches_df = read_table(spark, messy_dir, "stored_matches")
    compute_match_standings(matches_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    build_features(matches_df).explain()
    plan = capsys.readouterr().out
    for forbidden in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "avg_h",
    ):
        assert forbidden not in plan


def test_extreme_goal_counts_do_not_cause_overflow_errors(spark):
    draws = [make_match("A", "B", "999999999-999999999", day) for day in (1, 2, 3)]
    wins = [make_match("X", "Y", "999999999-0", day, league="M") for day in (1, 2, 3)]
    matches_df = make_stored_matches_df(
        spark,
        *draws,
        *wins,
        make_match("C", "A", on=4),
        make_match("X", "Y", on=4, league="M"),
    )
    unplayed_df = build_features(matches_df).filter("ftr IS NULL")
    assert values(unplayed_df, "away_rank", "away_gd", "gd_diff") == [
        (1, 0, 0),
        (2, 1 - 2**31, 2**31 - 1),
    ]
