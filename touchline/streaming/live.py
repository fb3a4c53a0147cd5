"""Streams that incrementally update league tables and team form from match rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.dedupe import deduplicate_keep_last
from touchline.operators.form import compute_current_form, get_latest_results
from touchline.operators.sides import SERIES_ORDER, explode_team_rows
from touchline.operators.standings import build_current_tables
from touchline.plans.workspace import Workspace
from touchline.schema import MATCH_COLUMNS, MATCH_KEY, ROW_KEY, SEASON_KEY, TEAM_KEY
from touchline.sources.scratch import materialize
from touchline.streaming.runner import CommitMarkers, start_table_stream


def start_league_tables_stream(
    workspace: Workspace, matches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `workspace.league_tables`, deduplicating matches by highest `match_id`.

    Each micro-batch recomputes standings only for the seasons it contains.
    """
    state = workspace.table("state/latest_matches", SEASON_KEY, folder="season")

    def process_batch(batch: DataFrame, marks: CommitMarkers) -> None:
        seasons = materialize(batch.select(*SEASON_KEY).distinct(), "seasons")
        if not state.has_marks(marks):
            candidates = (
                batch.unionByName(state.read_keys(seasons)) if state.exists() else batch
            )
            state.replace(
                seasons,
                deduplicate_keep_last(candidates, MATCH_KEY, ["match_id"]),
                marks,
            )
        workspace.league_tables.replace(
            seasons, build_current_tables(state.read_keys(seasons)), marks
        )

    match_rows = matches.select(*ROW_KEY, *MATCH_COLUMNS)
    return start_table_stream(
        workspace,
        "league_tables",
        match_rows,
        workspace.league_tables,
        process_batch,
        every,
    )


def start_team_form_stream(
    workspace: Workspace, matches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `workspace.team_form`. A team's state is its match count and last five results."""
    state = workspace.table("state/latest_results", TEAM_KEY, folder="season")

    def process_batch(batch: DataFrame, marks: CommitMarkers) -> None:
        teams = materialize(
            batch.groupBy(*TEAM_KEY).agg(F.expr("count(*) AS played")), "teams"
        )
        if not state.has_marks(marks):
            candidates, counts = batch, teams
            if state.exists():
                previous_state = state.read_keys(teams)
                candidates = candidates.unionByName(
                    previous_state.select(*batch.columns)
                )
                counts = counts.unionByName(
                    previous_state.filter("age = 1").select(*teams.columns)
                )
            counts = counts.groupBy(*TEAM_KEY).agg(F.expr("sum(played) AS played"))
            state.replace(
                teams.drop("played"),
                get_latest_results(candidates).join(counts, TEAM_KEY),
                marks,
            )
        workspace.team_form.replace(
            teams.drop("played"), compute_current_form(state.read_keys(teams)), marks
        )

    results = explode_team_rows(matches).filter("form_points IS NOT NULL")
    results = results.select(
        *TEAM_KEY, *SERIES_ORDER, "scored", "conceded", "form_points"
    )
    return start_table_stream(
        workspace, "team_form", results, workspace.team_form, process_batch, every
    )
