"""Key salting for skewed joins and shuffles, independent of the session's adaptive query execution settings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordering import get_max_rows_per_task
from touchline.sources.scratch import materialize

# Caps the size of the hot-key broadcast. Any key beyond the cap holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Temporary columns, with random suffixes to avoid collisions with input columns.
SALT, _PARTS = (f"_{name}_{uuid.uuid4().hex[:12]}" for name in ("salt", "parts"))


def find_hot_keys(
    key_counts: DataFrame, key: Sequence[str], size: str, max_rows: int
) -> DataFrame | None:
    """Return the keys whose `size` exceeds `max_rows` with their salt bucket counts, or None if there are none."""
    oversized = (
        key_counts.filter(F.col(size) > max_rows)
        .orderBy(F.desc(size))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = materialize(
        oversized.select(
            *key, F.ceil(F.col(size) / max_rows).cast("int").alias(_PARTS)
        ),
        "hot-keys",
    )
    return None if hot_keys.isEmpty() else hot_keys


def add_salt(
    df: DataFrame, hot_keys: DataFrame | None, spread_by: Sequence[str]
) -> DataFrame:
    """Add the `SALT` column: a hash bucket of the `spread_by` columns for hot keys, and 0 for all other keys."""
    if hot_keys is None:
        return df.withColumn(SALT, F.lit(0))
    salt = F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col(_PARTS)), F.lit(0)).cast(
        "int"
    )
    return (
        df.join(F.broadcast(hot_keys), hot_keys.columns[:-1], "left")
        .withColumn(SALT, salt)
        .drop(_PARTS)
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a `lookup` table that has few rows per key.

    A lookup within the session's broadcast threshold uses a plain join. Otherwise rows are counted per key,
    and each hot key is salted across several tasks, with its lookup rows replicated for every salt value.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        size: a column of `lookup` with each key's precomputed row count, which avoids counting `df`.
        spread_by: columns that distinguish rows with the same key, hashed for the salt. Defaults to all columns.
    """
    key = list(key)
    if _fits_broadcast(lookup):
        return df.join(lookup, key, how)
    key_counts = lookup if size else df.groupBy(*key).count()
    hot_keys = find_hot_keys(
        key_counts, key, size or "count", get_max_rows_per_task(df.sparkSession)
    )
    if hot_keys is None:
        return df.join(lookup, key, how)
    salts = F.expr(f"explode(sequence(0, coalesce({_PARTS}, 1) - 1))")
    salted_lookup = (
        lookup.join(F.broadcast(hot_keys), key, "left")
        .withColumn(SALT, salts)
        .drop(_PARTS)
    )
    return (
        add_salt(df, hot_keys, spread_by or ["*"])
        .join(salted_lookup, [*key, SALT], how)
        .drop(SALT)
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
