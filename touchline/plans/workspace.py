"""Storage layout of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import SEASON_KEY, TEAM_KEY
from touchline.sources.scratch import new_scratch_path
from touchline.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """Catalog of the tables under `root`, a directory on storage shared by the whole cluster.

    `retention` applies to every table; see `VersionedTable`.
    """

    spark: SparkSession
    root: str
    retention: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty temporary workspace for the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of the table, export or checkpoint `name`."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), folder: str | None = None
    ) -> VersionedTable:
        """Return a Parquet table with an optional overwrite key (`key`) and partition column (`folder`)."""
        return VersionedTable(
            self.spark, self.path(name), key, folder, retention=self.retention
        )

    def season_table(self, name: str, *sort_columns: str) -> VersionedTable:
        """Return a table that is overwritten by (league, season) key and sorted by `sort_columns` within each key.

        The table is partitioned by season, with files sorted by league. Also partitioning by league
        would produce small files of a few hundred rows, and the file count would grow with the data.
        """
        return VersionedTable(
            self.spark,
            self.path(name),
            SEASON_KEY,
            "season",
            ["league", *sort_columns],
            self.retention,
        )

    def quarantine(self, name: str, rejects: DataFrame, source_id_column: str) -> None:
        """Append rejected rows to `quarantine/<name>`, skipping source IDs that are already quarantined."""
        table = self.table(f"quarantine/{name}")
        if table.exists():
            rejects = rejects.join(table.read(), source_id_column, "left_anti").select(
                *rejects.columns
            )
            if rejects.isEmpty():
                return
        table.append(rejects)

    @property
    def store(self) -> VersionedTable:
        """Results and fixtures. The replaced-key metadata tracks the last update applied to each season."""
        return self.season_table("store", "row_no")

    @property
    def archive(self) -> VersionedTable:
        """Matches loaded from season files. The replaced-key metadata tracks each season's source file."""
        return self.season_table("archive", "line_no")

    @property
    def statistics(self) -> VersionedTable:
        """Season file statistics and odds in long format. The replaced-key metadata tracks each season's source file."""
        return self.season_table("statistics", "line_no")

    @property
    def features(self) -> VersionedTable:
        """The feature table, partitioned by season. Overwritten by league, as a league's seasons depend on each other."""
        return replace(
            self.table("features", ["league"], folder="season"), regroup=False
        )

    @property
    def models(self) -> VersionedTable:
        """The three-way and two-way models used to forecast fixtures."""
        return self.table("models")

    @property
    def choices(self) -> VersionedTable:
        """The hyperparameters and season lists promoted to production, one row per model."""
        return self.table("choices")

    @property
    def pipelines(self) -> str:
        """The directory of saved MLlib models referenced by the model tables."""
        return self.path("pipelines")

    @property
    def forecasts(self) -> VersionedTable:
        """The latest forecast for each unplayed match."""
        return self.table("forecasts")

    @property
    def downloads(self) -> VersionedTable:
        """The lines of each season's latest download that the stream has ingested so far."""
        return self.table("state/downloads", SEASON_KEY, folder="season")

    @property
    def compared_downloads(self) -> VersionedTable:
        """The download that a matchday run last compared each season against, with its line count."""
        return self.table("state/compared_downloads", SEASON_KEY)

    @property
    def feeds(self) -> VersionedTable:
        """All parsed fixture feeds, with their status and entries."""
        return self.table("state/feeds")

    @property
    def league_tables(self) -> VersionedTable:
        """The live standings for each season."""
        return self.season_table("league_tables", "table_rank")

    @property
    def team_form(self) -> VersionedTable:
        """Each team's form ahead of its next match."""
        return self.table("team_form", TEAM_KEY)

    @property
    def weekly_loss(self) -> VersionedTable:
        """Accuracy and log loss of the published forecasts by week."""
        return self.table("weekly_loss", ["model_name", "ways", "week_start"])

    @property
    def settlements(self) -> VersionedTable:
        """Published forecasts whose match result is available."""
        return self.table("settlements")

    @property
    def fixture_forecasts(self) -> VersionedTable:
        """The streaming forecasts for each season's next matchday."""
        return self.season_table("fixture_forecasts", "row_no")
