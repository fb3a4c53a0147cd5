"""Merge season downloads and fixture feeds into the match store.

Store rows have a `row_no` (1-based position within the season) and an `origin`:
"stored", "download" or "feed". Every function returns only the seasons that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.dedupe import deduplicate_keep_last
from touchline.operators.downloads import latest_downloads, lines_of
from touchline.operators.ordering import GroupOrdering, number_rows
from touchline.operators.skew import join_lookup
from touchline.schema import (
    EXTRA_COLUMNS,
    STORAGE_SORT_ORDER,
    FIXTURE_COLUMNS,
    MATCH_COLUMNS,
    MATCH_KEY,
    SEASON_KEY,
    STORE_COLUMNS,
)

# Updates are applied in this order. On a timestamp tie, "download" sorts before "feed" and is applied first.
UPDATE_ORDER = ["fetched_at", "update_kind", "update_id"]


def build_initial_store_rows(matches: DataFrame) -> DataFrame:
    """Build store rows from a match table, ordered by `match_id`. Missing statistics and odds columns are null."""
    extra_exprs = [
        f"{data_type}({name if name in matches.columns else 'NULL'}) AS {name}"
        for name, data_type in EXTRA_COLUMNS.items()
    ]
    df = matches.selectExpr(
        *SEASON_KEY, "match_id", *MATCH_COLUMNS, *extra_exprs, "'stored' AS origin"
    )
    return (
        GroupOrdering(df, STORAGE_SORT_ORDER, ["match_id"], in_ranges=True)
        .number(df, "row_no")
        .selectExpr(*STORE_COLUMNS)
    )


def build_downloaded_store_rows(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Build store rows from the deduplicated lines of one download per season.

    Downloads have no statistics or odds, so these are copied from each match's last row in `store`.
    """
    stats_and_odds = deduplicate_keep_last(
        store.select(*MATCH_KEY, "row_no", *EXTRA_COLUMNS), MATCH_KEY, ["row_no"]
    ).drop("row_no")
    df = lines.selectExpr(
        *SEASON_KEY, "line_no", *MATCH_COLUMNS, "'download' AS origin"
    )
    df = df.join(stats_and_odds, MATCH_KEY, "left")
    return number_rows(df, SEASON_KEY, ["line_no"], "row_no").selectExpr(*STORE_COLUMNS)


def filter_by_seasons(
    df: DataFrame, seasons: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose season is in `seasons`, or exclude them if `how` is "left_anti"."""
    return join_lookup(
        df,
        seasons.select(*SEASON_KEY).distinct(),
        SEASON_KEY,
        how,
        spread_by=FIXTURE_COLUMNS,
    )


def upsert_fixtures(
    store: DataFrame, fixtures: DataFrame, protect_results: bool = False
) -> DataFrame:
    """Replace the unplayed rows of each season in `fixtures`, which must contain one feed per season.

    Deduplication keeps the last row per match, so a fixture overwrites a result unless `protect_results` is set.
    """
    results = filter_by_seasons(store.filter("ftr IS NOT NULL"), fixtures)
    new_fixtures = fixtures.selectExpr(
        *SEASON_KEY, "entry_no AS row_no", *FIXTURE_COLUMNS, "'feed' AS origin"
    )
    combined = results.unionByName(
        new_fixtures, allowMissingColumns=True
    ).withColumnRenamed("row_no", "old_no")
    deduplicated = deduplicate_keep_last(
        combined,
        MATCH_KEY,
        ["ftr IS NOT NULL" if protect_results else "ftr IS NULL", "old_no"],
    )
    return number_rows(
        deduplicated, SEASON_KEY, ["ftr IS NULL", "old_no"], "row_no"
    ).selectExpr(*STORE_COLUMNS)


def add_update_metadata(df: DataFrame, kind: str) -> DataFrame:
    """Add `update_kind` and `update_id` columns. `kind` is "download" or "feed"."""
    return df.selectExpr("*", f"'{kind}' AS update_kind", f"{kind}_id AS update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the timestamp, kind and id of each season's latest update."""
    return deduplicate_keep_last(
        updates.select(*SEASON_KEY, *UPDATE_ORDER), SEASON_KEY, UPDATE_ORDER
    )


def filter_newer_rows(
    df: DataFrame,
    last_applied: DataFrame | None,
    order_by: list[str],
    or_same: bool = False,
) -> DataFrame:
    """Keep rows newer than their season's high-water mark in `last_applied`, compared on the `order_by` columns."""
    if last_applied is None:
        return df
    sort_key = f"struct({', '.join(order_by)})"
    watermarks = last_applied.selectExpr(*SEASON_KEY, f"{sort_key} AS applied")
    is_newer = f"applied IS NULL OR {sort_key} {'>=' if or_same else '>'} applied"
    return (
        join_lookup(df, watermarks, SEASON_KEY, "left").filter(is_newer).drop("applied")
    )


def replay_updates(
    store: DataFrame, downloads: DataFrame, matchdays: DataFrame
) -> DataFrame:
    """Return the updated seasons after applying all downloads and feed matchdays in chronological order.

    No iteration is needed. The latest download supersedes all earlier updates. Each later feed replaces
    the previous feed's fixtures, so the only lasting effect of intermediate feeds is to delete the results
    they overwrote.
    """
    last_downloads = latest_downloads(downloads)
    later_feeds = filter_newer_rows(
        matchdays, last_downloads, ["fetched_at"], or_same=True
    )
    last_feeds = later_feeds.groupBy(*SEASON_KEY).agg(
        F.expr("max(struct(fetched_at, feed_id)).feed_id AS feed_id")
    )
    downloaded = build_downloaded_store_rows(
        lines_of(downloads, last_downloads), filter_by_seasons(store, last_downloads)
    )
    before_feeds = filter_by_seasons(store, last_downloads, "left_anti").unionByName(
        downloaded
    )
    after_feeds = upsert_fixtures(
        before_feeds.join(
            later_feeds.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
        ),
        matchdays.join(last_feeds, "feed_id", "left_semi"),
    )
    return filter_by_seasons(downloaded, last_feeds, "left_anti").unionByName(
        after_feeds
    )
