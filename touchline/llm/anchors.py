"""Find candidate duplicate text windows without shuffling one row per window.

Each window's anchor is its fixed-length subsequence with the minimum hash (a minimizer; Roberts
et al., 2004). Identical windows have identical anchors, and adjacent windows usually share one, so
a text reduces to a few runs of windows. If an anchor is unique in the corpus, no window in its run
is a duplicate. Counting anchors therefore prunes most text; hash collisions only reduce pruning.

A run is packed into one long: its start position in the high 32 bits, its window count in the low 32.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import slice_batches, stage

# Any odd number works; this one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
SPANS_SCHEMA = "array<struct<start: long, length: long>>"
_LOW_32_BITS_MASK = 2**32 - 1
_MAX_CACHED_POWERS = 1 << 19
_powers_cache: dict[int, np.ndarray] = {}


def _get_powers(base: int, count: int) -> np.ndarray:
    """Return base^1 through base^count, modulo 2^64."""
    if count > _MAX_CACHED_POWERS:
        return np.cumprod(np.full(count, base, np.uint64))
    if base not in _powers_cache:
        _powers_cache[base] = np.cumprod(np.full(_MAX_CACHED_POWERS, base, np.uint64))
    return _powers_cache[base][:count]


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, used to hash any slice in constant time."""

    def __init__(self, symbols: np.ndarray, base: int):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _get_powers(base, len(symbols) + 1)[1:], out=self._sums[1:])
        self._unshift = _get_powers(pow(base, -1, 2**64), len(symbols) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the slices with the given starts and lengths."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of size `length`."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]


@dataclass(frozen=True)
class SequenceBatch:
    """The concatenated bytes or words of several texts. Text n spans `bounds[n]` to `bounds[n + 1]`."""

    hashes: PrefixHashes
    bounds: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor. Positions are relative to the start of the `SequenceBatch`."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray

    def take(self, selector: np.ndarray) -> AnchorRuns:
        """Select runs by boolean mask or index array."""
        return AnchorRuns(*(values[selector] for values in vars(self).values()))

    def without(
        self, sequences: SequenceBatch, excluded_runs: pa.ListArray
    ) -> AnchorRuns:
        """Filter out `excluded_runs`, given as one list of packed runs per text."""
        rows = np.repeat(
            np.arange(len(excluded_runs)),
            excluded_runs.value_lengths().fill_null(0).to_numpy(),
        )
        starts, _ = unpack_runs(excluded_runs.flatten().to_numpy())
        return self.take(~np.isin(self.start, sequences.bounds[rows] + starts))


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the value offsets into it. Values must be non-null."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_anchor_runs(
    sequences: SequenceBatch, window_size: int, anchor_length: int
) -> AnchorRuns:
    """Group windows into runs by anchor, skipping those that cross a text boundary. Ties use the leftmost anchor."""
    anchors = sequences.hashes.sliding(anchor_length)
    minimizers = (anchors & ~np.uint64(_LOW_32_BITS_MASK)) | np.arange(
        len(anchors), dtype=np.uint64
    )
    width = 1
    num_candidates = window_size - anchor_length + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    text_starts = sequences.bounds[:-1]
    valid_ends = sequences.bounds[1:] - window_size + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[text_starts[text_starts < valid_ends]] = is_boundary[
        valid_ends[text_starts < valid_ends]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    anchor_starts = minimizers[starts].view(np.int64) & _LOW_32_BITS_MASK
    runs = AnchorRuns(
        sequences.owner(starts),
        starts,
        np.diff(boundaries),
        anchor_starts,
        anchors[anchor_starts].view(np.int64),
    )
    return runs.take(starts < valid_ends[runs.row])


def pack_runs(starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Pack runs into longs that sort by start position."""
    return starts.astype(np.int64) << 32 | window_counts


def unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs into start positions and window counts."""
    return runs >> 32, runs & _LOW_32_BITS_MASK


def merge_runs_into_spans(
    starts: np.ndarray, window_counts: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint runs of windows into maximal (start, length) spans."""
    if not len(starts):
        return []
    ends = starts + window_counts + (window_size - 1)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    return list(zip(starts.tolist(), (ends - starts).tolist()))


def iter_uncovered_segments(
    symbols: Sequence, spans: Sequence[tuple[int, int]]
) -> Iterator[Sequence]:
    """Yield the segments of `symbols` before, between and after the sorted spans."""
    position = 0
    for start, length in spans:
        yield symbols[position:start]
        position = start + length
    yield symbols[position:]


def find_unique_anchor_runs(
    texts: DataFrame,
    to_sequences: Callable[[pa.Array], SequenceBatch],
    window_size: int,
    anchor_length: int,
) -> DataFrame:
    """Collect each text's runs with a globally unique anchor into `lone`. Texts with none are omitted.

    `texts` must have a binary `text` column. All other columns must be longs and form the text's key.
    """
    key_cols = [name for name in texts.columns if name != "text"]

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sequences = to_sequences(batch["text"])
            runs = find_anchor_runs(sequences, window_size, anchor_length)
            # Periodic text repeats its anchor every period, and two occurrences are enough to rule out uniqueness.
            is_redundant = np.zeros(len(runs.anchor), bool)
            is_redundant[2:] = (runs.anchor[2:] == runs.anchor[1:-1]) & (
                runs.anchor[2:] == runs.anchor[:-2]
            )
            runs = runs.take(~is_redundant)
            packed = pack_runs(runs.start - sequences.bounds[runs.row], runs.windows)
            run_batch = (
                batch.select(key_cols)
                .take(runs.row)
                .append_column("run", pa.array(packed))
            )
            yield run_batch.append_column("anchor", pa.array(runs.anchor))

    anchors = texts.mapInArrow(
        extract_anchors,
        ", ".join(f"{name} long" for name in [*key_cols, "run", "anchor"]),
    )
    # min() recovers a unique anchor's only row, which avoids joining the counts back to the rows of hot anchors.
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), *(F.min(c).alias(c) for c in [*key_cols, "run"])
    )
    return stage(
        anchor_counts.filter("count = 1")
        .groupBy(*key_cols)
        .agg(F.collect_list("run").alias("lone")),
        "lone-runs",
    )
