"""Exact substring deduplication using a compacted word-level de Bruijn graph.

Each window of k words is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, and a document
is a walk along those edges. Only segments whose anchor occurs more than once are added to the graph:

1. Deduplicate the walks, then aggregate each edge's occurrence count, predecessors and successors.
2. Join each junction (a repeated edge with several neighbours) back to its walks and their document
   positions. Repeated edges between junctions are compacted into a non-branching path.
3. Edges are only hashes, so verify each path by comparing the SHA-256 digests of all its occurrences.
   The rare paths with mismatched digests fall back to a per-window comparison.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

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
    WORD_PATTERN,
    document_key,
    join_documents,
    slice_batches,
    stage,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from touchline.operators.skew import join_lookup

MIN_WORDS = 35
# Maximum number of candidate anchors per window, and the size of the block of windows in which equal anchors
# share a walk. A walk therefore has fewer than 63 edges, so each of its bitmasks fits in a long.
_ANCHOR_CHOICES = 28
# Sentinel for the missing neighbour of a document's first or last edge.
_NO_EDGE = 0
_KEY = list(DOCUMENT_KEY)
_WALK = ["entry", "walk"]
_PATH_TYPE = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "path": pa.int64(),
        "digest": pa.binary(),
        "runs": pa.list_(pa.int64()),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, hash_base: int = HASH_BASE
) -> DataFrame:
    """Remove duplicate passages, adding `n_words`, `kept` (space-joined remaining words) and `removed` (word spans).

    A window of `min_words` words is a duplicate if exactly the same words occur elsewhere in the input, in
    the same document or another. All occurrences are removed, including the first. Every row is a separate
    document regardless of its id, so identical rows count as duplicates of each other. `hash_base` must be odd
    and does not affect the result. A task needs about 30 bytes of memory per byte of its longest document.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    tasks = _GraphTasks(
        min_words, max(min_words - _ANCHOR_CHOICES + 1, min(min_words, 5)), hash_base
    )
    texts = docs.select(*document_key(docs), text_bytes(docs["text"]).alias("text"))
    unique_runs = find_unique_anchor_runs(
        texts, tasks.read, min_words, tasks.anchor_length
    )
    walk_schema = "doc long, variant long, start long, length int, edges array<long>"
    doc_walks = texts.join(unique_runs, _KEY, "left").mapInArrow(
        tasks.walks, walk_schema
    )
    masks = _mark_junctions(
        stage(
            doc_walks.selectExpr("*", "edges[1] AS entry", "xxhash64(edges) AS walk"),
            "visits",
        )
    )
    path_schema = "doc long, variant long, path long, digest binary, runs array<long>"
    occurrences = stage(
        texts.join(masks, _KEY).mapInArrow(tasks.paths, path_schema), "path-places"
    )
    verified = _verify(occurrences, texts, min_words).groupBy(*_KEY)
    duplicates = stage(
        verified.agg(F.flatten(F.collect_set("runs")).alias("runs")), "repeats"
    )
    dedup_udf = make_text_udf(
        tasks.cut_repeats,
        f"struct<n_words: long, kept: string, removed: {SPANS_SCHEMA}>",
    )
    return with_struct_fields(
        docs,
        join_documents(docs, duplicates),
        dedup_udf(docs["text"], duplicates["runs"]),
    )


def _mark_junctions(doc_walks: DataFrame) -> DataFrame:
    """Return each document's walks with edge bitmasks: `repeated`, `opens` (path start) and `closes` (path end)."""
    walks = stage(
        doc_walks.groupBy(*_WALK, "edges").agg(F.count("*").alias("visits")), "walks"
    )
    steps = walks.selectExpr(
        "*", "posexplode(slice(edges, 2, size(edges) - 2)) AS (step, edge)"
    )

    def build_branch_condition(neighbour: str) -> str:
        return f"min({neighbour}) != max({neighbour}) OR min({neighbour}) = {_NO_EDGE}"

    edges = steps.groupBy("edge").agg(
        F.expr("sum(visits) = 1 AS single"),
        F.expr(f"{build_branch_condition('edges[step]')} AS opens"),
        F.expr(f"{build_branch_condition('edges[step + 2]')} AS closes"),
        F.count("*").alias("walks"),
    )
    # All other edges are interior to a repeated path and need no flags.
    junctions = stage(edges.filter("single OR opens OR closes"), "junctions")
    flagged = join_lookup(
        steps.select(*_WALK, "visits", "step", "edge"),
        junctions,
        ["edge"],
        size="walks",
    )
    flags = ["single", "opens", "closes"]
    masks = flagged.groupBy(*_WALK, "visits").agg(
        *(F.expr(f"bit_or(bigint({c}) << step) AS {c}") for c in flags)
    )
    joined = join_lookup(
        doc_walks.drop("edges"),
        stage(masks, "walk-marks"),
        _WALK,
        "left",
        size="visits",
    )
    repeated = joined.fillna(0, flags).withColumn(
        "repeated", F.expr("((1L << length) - 1) & ~single")
    )
    masks_agg = F.collect_set(F.struct("start", "repeated", "opens", "closes")).alias(
        "marks"
    )
    return stage(
        repeated.filter("repeated != 0").groupBy(*_KEY).agg(masks_agg), "document-marks"
    )


def _verify(places: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the `runs` of duplicate windows by document, dropping false positives caused by hash collisions."""
    digest_counts = places.groupBy("path", "digest").count().groupBy("path")
    collisions = digest_counts.agg(
        F.count("*").alias("wordings"), F.sum("count").alias("places")
    ).filter("wordings > 1")
    collisions = stage(collisions, "disputed-paths")
    if collisions.isEmpty():
        return places.select(*_KEY, "runs")
    verified = join_lookup(places, collisions, ["path"], "left_anti", size="places")
    # Keep the count: identical rows emit the same occurrences again, which is what marks them as duplicates.
    unverified = (
        join_lookup(places, collisions, ["path"], "left_semi", size="places")
        .groupBy(*_KEY, "runs")
        .count()
    )
    docs = texts.join(unverified, _KEY, "left_semi").distinct()
    docs = docs.select(
        *_KEY,
        F.regexp_extract_all(
            F.col("text").cast("string"), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    starts_expr = "flatten(transform(runs, run -> sequence(run >> 32, (run >> 32) + (run & 4294967295) - 1)))"
    windows = unverified.join(docs, _KEY).selectExpr(
        "*", f"explode({starts_expr}) AS start"
    )
    digest_expr = f"unhex(sha2(concat_ws(' ', slice(words, int(start) + 1, {window:d})), 256)) AS wording"
    windows = stage(
        windows.selectExpr(*_KEY, "start", "count", digest_expr), "disputed-windows"
    )
    duplicates = stage(
        windows.groupBy("wording")
        .agg(F.sum("count").alias("copies"))
        .filter("copies > 1"),
        "wordings",
    )
    resolved = join_lookup(windows, duplicates, ["wording"], "left_semi", size="copies")
    return verified.select(*_KEY, "runs").unionByName(
        resolved.selectExpr(*_KEY, "array((start << 32) + 1) AS runs")
    )


@dataclass(frozen=True)
class _WordOffsets(SequenceBatch):
    """A tokenized batch in which word n is `data[starts[n]:ends[n]]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _GraphTasks:
    """Executor-side steps of passage deduplication."""

    window: int
    anchor_length: int
    base: int

    def read(self, texts: pa.Array) -> _WordOffsets:
        data, bounds = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        word_hashes = PrefixHashes(data, self.base).of(starts, ends - starts) + (
            ends - starts
        ).astype(np.uint64)
        # Mix the bits; otherwise the nested polynomial hashes collide when letters move between words.
        word_hashes ^= word_hashes >> 29
        return _WordOffsets(
            PrefixHashes(word_hashes, self.base),
            np.searchsorted(starts, bounds),
            data,
            starts,
            ends,
        )

    def walks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of each run with a non-unique anchor, padded with the preceding and following edge."""
        for batch in slice_batches(batches, "text"):
            words = self.read(batch["text"])
            runs = find_anchor_runs(words, self.window, self.anchor_length).without(
                words, batch["lone"]
            )
            if not len(runs.row):
                continue
            offsets = runs.start - words.bounds[runs.row]
            same_group = (
                (np.diff(runs.row) == 0)
                & (np.diff(runs.anchor) == 0)
                & (np.diff(offsets // _ANCHOR_CHOICES) == 0)
            )
            first_run_idx = np.flatnonzero(
                np.append(True, ~same_group | (np.diff(offsets) != runs.windows[:-1]))
            )
            rows, lengths = runs.row[first_run_idx], np.add.reduceat(
                runs.windows, first_run_idx
            )
            bounds = np.append(0, np.cumsum(lengths + 2))
            positions = np.arange(bounds[-1]) + np.repeat(
                runs.start[first_run_idx] - 1 - bounds[:-1], lengths + 2
            )
            edge_rows = np.repeat(rows, lengths + 2)
            in_doc = (positions >= words.bounds[edge_rows]) & (
                positions + self.window <= words.bounds[edge_rows + 1]
            )
            edges = np.full(len(positions), _NO_EDGE, np.int64)
            edges[in_doc] = words.hashes.of(positions[in_doc], self.window).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _KEY},
                    "start": offsets[first_run_idx],
                    "length": lengths.astype(np.int32),
                    "edges": pa.ListArray.from_arrays(bounds, edges),
                }
            )

    def paths(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's compacted path occurrences, keyed by first edge, with a digest of their words."""
        for batch in slice_batches(batches, "text"):
            words = self.read(batch["text"])
            data = flatten_bytes(batch["text"])[0].tobytes()
            starts, lengths = _compact_repeated_edges(words, batch["marks"])
            rows = words.owner(starts)
            columns = (
                rows,
                words.hashes.of(starts, self.window).view(np.int64),
                words.starts[starts],
                words.ends[starts + lengths + self.window - 2],
                pack_runs(starts - words.bounds[rows], lengths),
            )
            occurrences = defaultdict(list)
            for row, path, start_byte, end_byte, run in zip(
                *(column.tolist() for column in columns)
            ):
                occurrences[row, path, data[start_byte:end_byte]].append(run)
            rows, paths, passages = zip(*occurrences)
            digests = [
                hashlib.sha256(b" ".join(passage.split())).digest()
                for passage in passages
            ]
            keys = [batch[name].take(list(rows)) for name in _KEY]
            yield pa.record_batch(
                [*keys, list(paths), digests, list(occurrences.values())], _PATH_TYPE
            )

    def cut_repeats(self, texts: list[bytes], duplicate_runs: pa.ListArray) -> pa.Array:
        word_counts, kept, removed = [], [], []
        for text, runs in zip(texts, duplicate_runs.to_numpy(zero_copy_only=False)):
            words = text.split()
            spans = (
                []
                if runs is None
                else merge_runs_into_spans(*unpack_runs(np.sort(runs)), self.window)
            )
            word_counts.append(len(words))
            kept.append(
                b" ".join(
                    b" ".join(segment)
                    for segment in iter_uncovered_segments(words, spans)
                    if segment
                )
            )
            removed.append(spans)
        kept = pa.array(kept, pa.binary()).view(pa.string())
        fields = [
            pa.array(word_counts, pa.int64()),
            kept,
            pa.array(removed, SPANS_TYPE),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "kept", "removed"])


def _compact_repeated_edges(
    words: _WordOffsets, marks: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and edge count of each non-branching path of repeated edges."""
    rows = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
    offsets, *masks = (field.to_numpy() for field in marks.flatten().flatten())
    walk_starts = words.bounds[rows] + offsets
    order = np.argsort(walk_starts)
    is_repeated, is_start, is_end = (
        np.unpackbits(mask[order].astype("<i8").view(np.uint8), bitorder="little").view(
            bool
        )
        for mask in masks
    )
    bit_idx = np.flatnonzero(is_repeated)
    positions = walk_starts[order][bit_idx // 64] + bit_idx % 64
    is_start = is_start[bit_idx]
    is_end = is_end[bit_idx]
    path_starts = np.flatnonzero(
        np.append(True, is_start[1:] | is_end[:-1] | (np.diff(positions) > 1))
    )
    return positions[path_starts], np.diff(path_starts, append=len(positions))
