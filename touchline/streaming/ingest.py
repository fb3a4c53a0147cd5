"""Streaming ingestion into the archive and the match store.

Recency is determined by comparing the timestamps and IDs in the data with those each table has recorded
per season. Results are therefore independent of batch boundaries and arrival order, with no late-data cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.downloads import DOWNLOAD_KEY, latest_downloads, lines_of
from touchline.plans.archive import load_files
from touchline.plans.store import apply_downloads, upsert_fixtures
from touchline.plans.workspace import Workspace
from touchline.schema import SEASON_KEY
from touchline.sources.scratch import materialize
from touchline.sources.season_files import FILE_PREFIX
from touchline.sources.tables import ensure_min_partitions
from touchline.streaming.runner import CommitMarkers, start_table_stream


def start_season_files_stream(
    workspace: Workspace,
    files: DataFrame,
    prefix: str = FILE_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads season files into the archive. A newer file overwrites its season."""

    def process_batch(batch: DataFrame, marks: CommitMarkers) -> None:
        load_files(workspace, ensure_min_partitions(batch), prefix, marks)

    return start_table_stream(
        workspace, "season_files", files, workspace.archive, process_batch, every
    )


def start_downloads_stream(
    workspace: Workspace, downloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that syncs each downloaded season in the store with its latest download.

    A download may span micro-batches, so the lines of each season's latest download are staged in
    `workspace.downloads`. A season is rewritten only if a batch adds new lines there.
    """
    staging_table = workspace.downloads

    def process_batch(batch: DataFrame, marks: CommitMarkers) -> None:
        seasons = materialize(batch.select(*SEASON_KEY).distinct(), "seasons")
        staged = (
            staging_table.read_keys(seasons)
            if staging_table.exists()
            else batch.limit(0)
        )
        candidates = batch.unionByName(staged, allowMissingColumns=True)
        lines = materialize(lines_of(candidates, latest_downloads(candidates)), "lines")
        changed_keys = (
            lines.join(staged, [*DOWNLOAD_KEY, "line_no"], "left_anti")
            .select(*DOWNLOAD_KEY)
            .distinct()
        )
        changed_keys = materialize(changed_keys, "downloads")
        if not changed_keys.isEmpty():
            apply_downloads(workspace, lines, changed_keys)
        staging_table.replace(
            changed_keys, lines.join(changed_keys, SEASON_KEY, "left_semi"), marks
        )

    return start_table_stream(
        workspace, "downloads", downloads, staging_table, process_batch, every
    )


def start_feeds_stream(
    workspace: Workspace,
    responses: DataFrame,
    aliases: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each season's next matchday from feeds into the store, never overwriting results."""

    def process_batch(batch: DataFrame, marks: CommitMarkers) -> None:
        upsert_fixtures(workspace, batch, aliases, protect_results=True, marks=marks)

    return start_table_stream(
        workspace, "feeds", responses, workspace.store, process_batch, every
    )
