"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` expressions.

    Partial aggregation removes duplicates before the shuffle, even for heavily skewed keys.
    """
    columns = df.columns
    value_cols_sql = ", ".join(name for name in columns if name not in key)
    deduplicated = df.groupBy(*key).agg(
        F.expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS kept"
        )
    )
    return deduplicated.selectExpr(
        *(name if name in key else f"kept.{name}" for name in columns)
    )
