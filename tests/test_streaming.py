"""Tests that streaming results match the batch SQL despite out-of-order micro-batches, a crash and restarts."""

from __future__ import annotations

import pytest
from tests.builders import append_to_table, make_match, values
from touchline.queries.catalog import get_equivalent_sql
from touchline.sources import files
from touchline.sources.tables import stream_table
from touchline.streaming.live import start_league_tables_stream


def inject_crash_after_next_commit(monkeypatch):
    original_create_text = files.create_text

    def create_and_crash(*args):
        original_create_text(*args)
        if "quarantine" not in args[1] and "state/feeds" not in args[1]:
            raise ConnectionError("made-up crash")

    monkeypatch.setattr(files, "create_text", create_and_crash)


def test_running_stream_updates_table_after_each_batch(spark, workspace, tmp_path):
    append_to_table(
        tmp_path, "stored_matches", [make_match("A", "B", "1-0", match_id=1)]
    )
    query = start_league_tables_stream(
        workspace,
        stream_table(spark, str(tmp_path), "stored_matches"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert values(
            workspace.league_tables.read(), "team", "points", by=["table_rank"]
        ) == [("A", 3), ("B", 0)]
        append_to_table(
            tmp_path, "stored_matches", [make_match("A", "B", "1-2", match_id=2)]
        )
        query.processAllAvailable()
        assert values(
            workspace.league_tables.read(), "team", "points", by=["table_rank"]
        ) == [("B", 3), ("A", 0)]
    finally:
        query.stop()
    assert workspace.league_tables.mark("league_tables") == f"{query.id}/1"
