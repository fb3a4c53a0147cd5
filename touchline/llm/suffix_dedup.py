"""Byte-level substring deduplication using sparse suffix arrays (based on Lee et al., ACL 2022).

Runs of windows with a unique anchor are first occurrences. The byte segments of all other runs are
shuffled by anchor, and each task sorts the suffixes starting at the anchor and the reversed prefixes ending
at it. Two windows are equal if and only if their longest common prefix (LCP) is long enough in both arrays.

Skewed anchors that are too frequent for one task, as in boilerplate, are handled in a second pass. Their
segments are deduplicated and then reshuffled, using each full window as its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.anchors import (
    HASH_BASE,
    SPANS_SCHEMA,
    SPANS_TYPE,
    PrefixHashes,
    SequenceBatch,
    find_anchor_runs,
    iter_uncovered_segments,
    merge_runs_into_spans,
    flatten_bytes,
    find_unique_anchor_runs,
    pack_runs,
    unpack_runs,
)
from touchline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    slice_batches,
    stage,
    text_bytes,
    make_text_udf,
    rebatch_by_key,
    with_struct_fields,
)
from touchline.llm.suffix_sort import sort_suffixes
from touchline.operators.skew import join_lookup

MIN_BYTES = 100
# Maximum number of segments per anchor to sort together.
MAX_GROUP_SIZE = 2_048
# A segment is identified by its document and start position.
_POSITION_KEY = [*DOCUMENT_KEY, "position"]
_SEGMENT_SCHEMA = "doc long, variant long, position long, anchor long, anchor_offset long, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group: int = MAX_GROUP_SIZE,
    hash_base: int = HASH_BASE,
) -> DataFrame:
    """Remove duplicate substrings, adding `kept` (remaining UTF-8 bytes) and `removed` (maximal duplicate spans).

    A substring of `min_bytes` bytes is a duplicate if it also starts earlier in the input: in a document with a
    smaller id, or earlier in the same one. Matches may overlap but never cross documents. A span boundary may
    split a multi-byte character, so `kept` is binary; use `make_valid_utf8` to convert it to text.

    Rows with the same id and text count as one document and share its result. Different texts with the same
    id are separate documents in a deterministic order. Neither `max_group` nor `hash_base`, which must be odd,
    affects the result. A task needs about 50 bytes of memory per byte of its longest document.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        *document_key(docs),
        F.expr("0L AS position"),
        text_bytes(docs["text"]).alias("text"),
    )
    tasks = _SuffixSearchTasks(min_bytes, -(-min_bytes // 3), hash_base)
    runs = reduce(
        DataFrame.unionByName, _find_first_occurrences(texts, tasks, max_group)
    )
    first_runs = stage(
        runs.groupBy(*DOCUMENT_KEY).agg(
            F.flatten(F.collect_list("runs")).alias("runs")
        ),
        "first-runs",
    )
    dedup_udf = make_text_udf(
        tasks.cut_repeats, f"struct<kept: binary, removed: {SPANS_SCHEMA}>"
    )
    return with_struct_fields(
        docs,
        join_documents(docs, first_runs),
        dedup_udf(docs["text"], first_runs["runs"]),
    )


def _find_first_occurrences(
    texts: DataFrame, tasks: _SuffixSearchTasks, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `runs` by document that together cover the first occurrence of every window."""
    unique_runs = find_unique_anchor_runs(
        texts, tasks.read, tasks.window, tasks.anchor_length
    )
    yield unique_runs.selectExpr(
        *DOCUMENT_KEY,
        "IF(position = 0, lone, transform(lone, r -> r + (position << 32))) AS runs",
    )

    segments = texts.join(unique_runs, _POSITION_KEY, "left").mapInArrow(
        tasks.doubtful_stretches, _SEGMENT_SCHEMA
    )
    if tasks.anchor_length == tasks.window:
        yield _deduplicate_segments(segments).selectExpr(
            *DOCUMENT_KEY, "array((position << 32) + 1) AS runs"
        )
        return
    segments = stage(segments, "stretches")
    hot_anchors = stage(
        segments.groupBy("anchor").count().filter(F.col("count") > max_group),
        "crowded-anchors",
    )
    non_skewed = join_lookup(
        segments, hot_anchors, ["anchor"], "left_anti", size="count"
    )
    by_anchor = non_skewed.repartition("anchor").sortWithinPartitions("anchor")
    runs = by_anchor.mapInArrow(tasks.first_runs, "doc long, variant long, run long")
    yield stage(
        runs.groupBy(*DOCUMENT_KEY).agg(F.collect_list("run").alias("runs")),
        "sorted-runs",
    )

    if not hot_anchors.isEmpty():
        skewed = _deduplicate_segments(
            join_lookup(segments, hot_anchors, ["anchor"], "left_semi", size="count")
        )
        yield from _find_first_occurrences(
            stage(skewed, "set-aside"), replace(tasks, anchor_length=tasks.window), 0
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("text")
        .agg(F.min(F.struct(*_POSITION_KEY)).alias("place"))
        .select("place.*", "text")
    )


@dataclass(frozen=True)
class _SuffixSearchTasks:
    """Executor-side steps of suffix array deduplication."""

    window: int
    anchor_length: int
    base: int

    def read(self, texts: pa.Array) -> SequenceBatch:
        data, bounds = flatten_bytes(texts)
        return SequenceBatch(PrefixHashes(data, self.base), bounds)

    def doubtful_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the byte segment of each run with a non-unique anchor, keeping only its first occurrence per text."""
        for batch in slice_batches(batches, "text"):
            sequences = self.read(batch["text"])
            data = flatten_bytes(batch["text"])[0].tobytes()
            runs = find_anchor_runs(sequences, self.window, self.anchor_length).without(
                sequences, batch["lone"]
            )
            ends = runs.start + runs.windows + (self.window - 1)
            first_seen: dict[tuple[int, bytes], int] = {}
            for run_idx, (row, start, end) in enumerate(
                zip(runs.row.tolist(), runs.start.tolist(), ends.tolist())
            ):
                first_seen.setdefault((row, data[start:end]), run_idx)
            runs = runs.take(np.array(list(first_seen.values()), int))
            yield pa.record_batch(
                {
                    **{name: batch[name].take(runs.row) for name in DOCUMENT_KEY},
                    "position": batch["position"].to_numpy()[runs.row]
                    + runs.start
                    - sequences.bounds[runs.row],
                    "anchor": runs.anchor,
                    "anchor_offset": runs.anchor_start - runs.start,
                    "text": pa.array(
                        [segment for _, segment in first_seen], pa.binary()
                    ),
                }
            )

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the runs of first-occurrence windows. The input segments must be sorted by anchor."""
        for batch in rebatch_by_key(batches, "anchor"):
            batch = batch.sort_by(
                [(name, "ascending") for name in ("anchor", *_POSITION_KEY)]
            )
            transitions = np.diff(
                self._first_windows(batch), axis=1, prepend=False, append=False
            )
            rows, offsets = np.nonzero(transitions)
            rows = rows[::2]
            starts = offsets[::2]
            ends = offsets[1::2]
            runs = pack_runs(batch["position"].to_numpy()[rows] + starts, ends - starts)
            yield batch.select(list(DOCUMENT_KEY)).take(rows).append_column(
                "run", pa.array(runs)
            )

    def _first_windows(self, segments: pa.RecordBatch) -> np.ndarray:
        """Return a (segment, start offset) mask of the windows that appear in no earlier segment."""
        data, bounds = flatten_bytes(segments["text"])
        groups = segments["anchor"].to_numpy()
        prefix_lengths = segments["anchor_offset"].to_numpy()
        anchor_starts = bounds[:-1] + prefix_lengths
        suffix_lengths = bounds[1:] - anchor_starts
        forward = sort_suffixes(data, anchor_starts, suffix_lengths, groups, self.base)
        backward = sort_suffixes(
            data[::-1], len(data) - anchor_starts, prefix_lengths, groups, self.base
        )
        is_first = np.zeros((len(groups), self.window - self.anchor_length + 1), bool)
        for offset in range(is_first.shape[1]):
            rows = np.flatnonzero(
                (prefix_lengths >= offset) & (suffix_lengths >= self.window - offset)
            )
            window_keys = (
                forward.classes(self.window - offset)[rows] << 32
                | backward.classes(offset)[rows]
            )
            first_rows = rows[np.unique(window_keys, return_index=True)[1]]
            is_first[first_rows, prefix_lengths[first_rows] - offset] = True
        return is_first

    def cut_repeats(self, texts: list[bytes], first_runs: pa.ListArray) -> pa.Array:
        """Remove duplicate windows, which are all those outside the first-occurrence runs."""
        kept, removed = [], []
        for text, runs in zip(texts, first_runs.to_numpy(zero_copy_only=False)):
            starts, run_lengths = unpack_runs(
                np.empty(0, np.int64) if runs is None else np.sort(runs)
            )
            gap_starts = np.append(0, starts + run_lengths)
            gap_sizes = np.append(starts, len(text) - self.window + 1) - gap_starts
            removed.append(
                merge_runs_into_spans(
                    gap_starts[gap_sizes > 0], gap_sizes[gap_sizes > 0], self.window
                )
            )
            kept.append(b"".join(iter_uncovered_segments(text, removed[-1])))
        fields = [pa.array(kept, pa.binary()), pa.array(removed, SPANS_TYPE)]
        return pa.StructArray.from_arrays(fields, ["kept", "removed"])
