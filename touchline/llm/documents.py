"""Shared utilities for corpus operators: document keys, staged tables and Arrow text batching."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import overridden
from touchline.sources.scratch import materialize

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Non-null composite key that identifies a document even when ids are null or shared by different texts.
DOCUMENT_KEY = ("doc", "variant")
_MAX_DOC_ID = 2**63 - 1
# Process texts in slices of about this size to bound memory use and improve CPU cache locality.
_SLICE_BYTES = 1 << 17

_STAGE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and let Spark clean up its shuffle files.

    Losing an executor then recomputes only the current step, and disk usage is bounded by the largest step.
    """
    with overridden(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, label)


def document_key(docs: DataFrame) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns, which sort by id (nulls last) and then by text hash."""
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64(docs["text"]).alias("variant")]


def text_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def join_documents(docs: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    """Join on `DOCUMENT_KEY`, which only `table` stores. Reference result columns through the input DataFrames."""
    return docs.join(
        table,
        [
            key_col == table[name]
            for key_col, name in zip(document_key(docs), DOCUMENT_KEY)
        ],
        how,
    )


def private_name(label: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(
    docs: DataFrame, joined: DataFrame, struct_col: Column
) -> DataFrame:
    """Select the columns of `docs` from `joined` and add the fields of `struct_col` as top-level columns."""
    temp_col = private_name("result")
    df = joined.select(docs["*"], struct_col.alias(temp_col))
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _slice_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return pairwise([0, *boundaries.tolist(), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices by the byte size of the non-null binary `column`. Values are never split."""
    for batch in batches:
        for start, end in _slice_ranges(batch[column]):
            yield batch[start:end]


def make_text_udf(
    batch_fn: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `batch_fn` on slices of texts (as lists of bytes) and of any extra Arrow arrays."""

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            batch_fn(
                texts[start:end].to_pylist(),
                *(array[start:end] for array in extra_arrays),
            )
            for start, end in _slice_ranges(texts)
        )

    udf = F.arrow_udf(apply, return_type)
    return lambda text, *extra_cols: udf(text_bytes(text), *extra_cols)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric `column` so that rows with the same key are in the same batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start]
    if pending is not None:
        yield pending
