"""Saturating casts that prevent a single bad row from overflowing a total."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MAX = 2**31 - 1


def saturating_int_casts(*columns: str) -> dict[str, Column]:
    """Return int casts of the columns for `withColumns`, clamping out-of-range values to +/-`_INT_MAX`."""
    return {
        name: F.expr(
            f"coalesce(try_cast({name} AS int), int(sign({name})) * {_INT_MAX})"
        )
        for name in columns
    }
