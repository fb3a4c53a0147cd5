"""Queries over raw season files, fixture feeds and team aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import aliases, fixtures
from touchline.plans.archive import load_files, load_statistics
from touchline.plans.store import announced_fixtures
from touchline.plans.workspace import Workspace
from touchline.schema import FIXTURE_COLUMNS, SEASON_KEY
from touchline.sources.feeds import feed_rejects, flatten_fixtures, read_feeds
from touchline.sources.scratch import materialize
from touchline.sources.season_files import audit_files, screen_files
from touchline.sources.tables import read_table, ensure_min_partitions


def _read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_feeds")


def _read_announced_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_fixtures(read_feeds(_read_feed_responses(spark, data_dir)))


def load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest accepted CSV file for each league and season into one typed match table."""
    return load_files(
        Workspace.scratch(spark),
        ensure_min_partitions(read_table(spark, data_dir, "season_files")),
    )


def load_statistics_and_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the statistics and bookmaker odds in the loaded season files, regardless of each file's schema."""
    return load_statistics(
        Workspace.scratch(spark),
        ensure_min_partitions(read_table(spark, data_dir, "season_files")),
    )


def season_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's load status and its valid, invalid and blank line counts."""
    files = ensure_min_partitions(read_table(spark, data_dir, "season_files"))
    return audit_files(files, screen_files(files))


def season_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined files and lines with their rejection reason and raw text, so they can be fixed upstream."""
    workspace = Workspace.scratch(spark)
    load_files(
        workspace, ensure_min_partitions(read_table(spark, data_dir, "season_files"))
    )
    return workspace.table("quarantine/season_files").read()


def flatten_fixture_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid entries of all parseable feeds into a history of announced fixtures."""
    return announced_fixtures(
        Workspace.scratch(spark), _read_feed_responses(spark, data_dir)
    ).select(
        "feed_id",
        "entry_no",
        *SEASON_KEY,
        "fetched_at",
        "match_date",
        "kickoff_time",
        "home_name",
        "away_name",
    )


def fixture_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds and entries that produce no fixture, with their rejection reason."""
    return feed_rejects(
        materialize(read_feeds(_read_feed_responses(spark, data_dir)), "feeds")
    )


def next_matchday_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first nine fixtures from each season's latest usable feed, with canonical team names."""
    feed_fixtures = flatten_fixtures(
        materialize(read_feeds(_read_feed_responses(spark, data_dir)), "feeds")
    )
    matchday = fixtures.next_matchday(
        feed_fixtures, read_table(spark, data_dir, "team_aliases")
    )
    return matchday.select(*SEASON_KEY, "entry_no", "feed_id", *FIXTURE_COLUMNS)


def fixtures_in_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Convert announced kickoffs from UTC to local dates and times, to match the results data."""
    return fixtures.local_kickoffs(_read_announced_fixtures(spark, data_dir), zone)


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable, empty and non-empty responses per league and day."""
    return fixtures.feed_health(read_feeds(_read_feed_responses(spark, data_dir)))


def unmapped_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed team names that do not resolve to a known team and would create duplicate teams."""
    return fixtures.unmapped_names(
        _read_announced_fixtures(spark, data_dir),
        read_table(spark, data_dir, "team_aliases"),
        read_table(spark, data_dir, "stored_matches"),
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its canonical name so that one lookup is enough, and flag cycles."""
    return aliases.resolve_chains(read_table(spark, data_dir, "team_aliases"))


def rescheduled_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures whose kickoff changed between feeds. A new date changes the store's merge key."""
    return fixtures.moved_kickoffs(_read_announced_fixtures(spark, data_dir))
