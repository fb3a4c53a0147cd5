"""Build the feature table: 34 features per match, all known before kickoff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.counts import saturating_int_casts
from touchline.functions.dates import weather_season
from touchline.operators.form import FORM_WEIGHTS, with_form
from touchline.operators.ordering import GroupOrdering
from touchline.operators.seasons import (
    SeasonSizeStats,
    run_by_season_size,
    compute_size_stats,
)
from touchline.operators.skew import join_lookup
from touchline.operators.standings import compute_season_standings
from touchline.operators.teams import (
    NEWCOMER_RANK,
    compute_final_ranks,
    get_last_season_ranks,
    assign_stadium_codes,
)
from touchline.schema import (
    FEATURE_COLUMNS,
    FORM_VALUES,
    MATCH_COLUMNS,
    ROW_KEY,
    SEASON_KEY,
    SIDES,
    TEAM_KEY,
    per_side,
    require_columns,
    get_row_id_column,
)
from touchline.sources.scratch import materialize

_HISTORY_COLUMNS = ("last_rank", "stadium")


@dataclass(frozen=True)
class FeatureConfig:
    """Feature computation options; see `standings.SNAPSHOTS`, `with_form` and `attach_last_rank`."""

    snapshot: str = "row"
    unplayed: str = "freeze"
    form_weights: Sequence[float] = FORM_WEIGHTS
    newcomer_rank: int = NEWCOMER_RANK


STANDARD_FEATURE_CONFIG = FeatureConfig()
# Prevents leakage between matches with the same kickoff and includes the latest result in a fixture's form.
CORRECTED_FEATURE_CONFIG = FeatureConfig(snapshot="kickoff", unplayed="skip")


def with_per_game_rates(rows: DataFrame) -> DataFrame:
    """Add each side's points and goal difference per game, defaulting to 0 before its first game."""
    return rows.withColumns(
        {
            f"{side}_{rate}": F.expr(
                f"coalesce(try_divide({side}_{total}, {side}_games), 0D)"
            )
            for rate, total in (("ppg", "points"), ("gdpg", "gd"))
            for side in SIDES
        }
    )


def with_home_away_diffs(rows: DataFrame, *names: str) -> DataFrame:
    """Add `<name>_diff`, the home value minus the away value."""
    return rows.selectExpr(
        "*", *(f"home_{name} - away_{name} AS {name}_diff" for name in names)
    )


def with_derived_features(rows: DataFrame) -> DataFrame:
    """Add features derived from the match date and both sides' standings, previous-season ranks and form."""
    rows = with_home_away_diffs(
        with_per_game_rates(rows), "rank", "last_rank", "form", "ppg", "gdpg"
    )
    rows = rows.withColumns(
        {
            "gd_diff": F.expr("bigint(home_gd) - away_gd"),
            "weather_season": weather_season(),
        }
    )
    return rows.withColumns(saturating_int_casts("gd_diff"))


def feature_table_columns(row_id: str = "match_id") -> list[str]:
    """Return the feature table's columns. `match_id` precedes `league`; a per-season row number follows it."""
    key = ["match_id", "league"] if row_id == "match_id" else ["league", row_id]
    return [*key, *MATCH_COLUMNS, "season", *FEATURE_COLUMNS]


def build_features(
    matches: DataFrame,
    prior_ranks: DataFrame | None = None,
    rules: FeatureConfig = STANDARD_FEATURE_CONFIG,
    seasons: DataFrame | None = None,
) -> DataFrame:
    """Return one row per match, played or unplayed, with its match columns and features.

    Args:
        matches: scanned several times, so pass a materialized table rather than an expensive query.
        prior_ranks: manually entered final ranks for seasons with no match data.
        seasons: optional leagues and seasons to restrict the output to. Other seasons are then
            used only for previous-season ranks and stadium codes.
    """
    row_id = get_row_id_column(matches)
    require_columns(matches, [*SEASON_KEY, row_id, *MATCH_COLUMNS], "the match table")
    if prior_ranks is not None:
        require_columns(
            prior_ranks, [*TEAM_KEY, "listed_rank"], "the table of prior ranks"
        )
    matches = matches.selectExpr(*SEASON_KEY, f"{row_id} AS match_id", *MATCH_COLUMNS)
    size_stats = compute_size_stats(matches)
    teams = _build_team_histories(matches, prior_ranks, size_stats)
    if seasons is not None:
        matches = join_lookup(
            matches, seasons, SEASON_KEY, "left_semi", spread_by=["match_id"]
        )
        teams = join_lookup(teams, seasons, SEASON_KEY, "left_semi", spread_by=["team"])
    # Union team histories with their season's matches to avoid shuffling the matches for each lookup.
    histories = teams.selectExpr("*", *(f"team AS {side}_team" for side in SIDES))
    rows = matches.unionByName(histories, allowMissingColumns=True)
    rows = run_by_season_size(
        rows, partial(_build_season_features, rules=rules), size_stats
    ).dropna(subset=["match_id", "stadium"])
    rows = with_derived_features(
        rows.fillna(rules.newcomer_rank, per_side("last_rank"))
    )
    return rows.withColumnRenamed("match_id", row_id).selectExpr(
        *feature_table_columns(row_id)
    )


def _build_team_histories(
    matches: DataFrame, prior_ranks: DataFrame | None, size_stats: SeasonSizeStats
) -> DataFrame:
    """Return the cross-season attributes `last_rank` and `stadium` per team and season, null where unavailable."""
    final_ranks = materialize(
        compute_final_ranks(matches, size_stats.small_seasons).select(
            *TEAM_KEY, "final_rank"
        ),
        "final-ranks",
    )
    with_ranks = final_ranks.dropna(subset=TEAM_KEY).join(
        get_last_season_ranks(final_ranks, prior_ranks).hint("merge"), TEAM_KEY, "left"
    )
    with_stadiums = with_ranks.join(
        assign_stadium_codes(matches, size_stats.small_leagues).hint("merge"),
        ["league", "team"],
        "left",
    )
    teams = with_stadiums.select(*TEAM_KEY, *_HISTORY_COLUMNS)
    return teams if size_stats.small_seasons else materialize(teams, "teams")


def _build_season_features(
    rows: DataFrame, bounded: bool, rules: FeatureConfig
) -> DataFrame:
    """Return match rows with both sides' standings, form and history. A non-null `team` marks an input history row."""
    add_form = partial(with_form, unplayed=rules.unplayed, weights=rules.form_weights)

    def add_form_and_history(sides: DataFrame, series: GroupOrdering) -> DataFrame:
        teams = rows.filter("team IS NOT NULL").select(*TEAM_KEY, *_HISTORY_COLUMNS)
        return add_form(sides, series).join(teams.hint("merge"), TEAM_KEY, "left")

    if bounded:
        flagged = rows.selectExpr("*", "team IS NOT NULL AS no_match").drop("team")
        standings = compute_season_standings(
            flagged,
            True,
            rules.snapshot,
            add_form,
            FORM_VALUES,
            MATCH_COLUMNS,
            _HISTORY_COLUMNS,
        )
    else:
        matches = rows.filter("team IS NULL").select(*ROW_KEY, *MATCH_COLUMNS)
        standings = compute_season_standings(
            matches,
            False,
            rules.snapshot,
            add_form_and_history,
            [*FORM_VALUES, *_HISTORY_COLUMNS],
            MATCH_COLUMNS,
        )
    return standings.withColumnRenamed("home_stadium", "stadium").drop("away_stadium")
