"""Look up queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    models,
    standings,
    standings_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: member
        for module in (ingest, store, standings, features, models, evaluation, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and member.__annotations__["return"] == "DataFrame"
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has a SQL constant of the same name in uppercase."""
    return {
        name: getattr(module, name.upper())
        for name in get_all_queries()
        for module in (
            ingest_sql,
            store_sql,
            standings_sql,
            features_sql,
            evaluation_sql,
            streams_sql,
        )
        if hasattr(module, name.upper())
    }
