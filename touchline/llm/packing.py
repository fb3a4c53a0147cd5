"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
hash-partitioned into shards, which mixes sources evenly, and each shard is packed in a single task.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.documents import private_name, slice_batches, stage, text_bytes
from touchline.operators.skew import SALT, find_hot_keys, add_salt
from touchline.session import get_shuffle_partitions

SEQUENCE_TOKENS = 4096
END_ID = 2
# Limits how much data a task sorts, even if the session has few shuffle partitions.
_SHARDS_PER_TASK = 32
# Size limit of each worker's word-to-token-ids cache, at about 130 bytes per entry.
_CACHED_WORDS = 1_000_000
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_MAX_LATIN_CHAR = "\N{LATIN SMALL LETTER Y WITH STROKE}"


def _build_latin_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map Latin letters to their normalized, pre-tokenized form, keeping only those that yield a single piece."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    letters = filter(str.isalpha, map(chr, range(ord(_MAX_LATIN_CHAR) + 1)))
    return {
        letter: pieces[0][0]
        for letter in letters
        if len(pieces := pre_tokenize(normalize(letter))) == 1
    }


class _TokenEncoder:
    """Encodes text as little-endian token ids, either in one call or word by word."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = np.dtype(f"<u{id_bytes}")
        normalization_map = _build_latin_normalization_map(tokenizer)
        self._letters = frozenset(normalization_map)
        self._spellings = str.maketrans(normalization_map)

    def whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type).tobytes()

    def by_word(self, text: bytes, cache: dict[bytes, bytes]) -> bytes:
        """Encode word by word, tokenizing only cache misses. Equivalent to `whole` if `works_by_word` is true."""
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        return b"".join(
            [cache.get(word) or self._word(word, cache) for word in text.split()]
        )

    def works_by_word(self) -> bool:
        """Check whether the tokenizer ignores whitespace and case, and splits trailing punctuation from letters."""
        punctuated = " ".join(
            f"Word{punct} ÉTÉ{punct * 3} it's{punct}."
            for punct in _TRAILING_PUNCTUATION
        )
        probe = f"It's 42,  times\nfaster.\t- SO \r\n\x0b\x0c far 7 7 ! ! {punctuated}".encode()
        return self.by_word(probe, {}) == self.whole(probe)

    def _word(self, word: bytes, cache: dict[bytes, bytes]) -> bytes:
        text = word.decode(errors="replace")
        if self._letters.issuperset(text):
            # Fast path for letter-only words: skip normalization and pre-tokenization, which dominate tokenizer time.
            tokens = self._model.tokenize(
                text.lower() if text.isascii() else text.translate(self._spellings)
            )
            width = self._id_type.itemsize
            ids = b"".join([token.id.to_bytes(width, "little") for token in tokens])
        elif (stem := text.rstrip(_TRAILING_PUNCTUATION)) != text and stem[
            -1:
        ] in self._letters:
            ids = self.by_word(f"{stem} {text[len(stem) :]}".encode(), cache)
        else:
            ids = self.whole(word)
        cache[word] = ids
        return ids


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each row of `docs`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids`, the piece's token ids as unsigned
    little-endian integers of `id_bytes` bytes each. Null or empty text yields one piece containing only
    `end_id`, and duplicate rows yield duplicate pieces. `tokenizer_file` is only needed on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if max(tokenizer.get_vocab_size() - 1, end_id) >= 256**id_bytes:
        raise ValueError(f"the ids of {tokenizer_file} do not fit {id_bytes} bytes")
    # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    initial_cache = {} if _TokenEncoder(tokenizer, id_bytes).works_by_word() else None
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, initial_cache)
    )
    eos_bytes = end_id.to_bytes(id_bytes, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _TokenEncoder(broadcast_state.value[0], id_bytes)
        cache = broadcast_state.value[1]
        for batch in slice_batches(batches, "text"):
            pieces = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = (
                    encoder.whole(text)
                    if cache is None
                    else encoder.by_word(text, cache)
                ) + eos_bytes
                num_tokens = len(ids) // id_bytes
                for start in range(0, num_tokens, capacity):
                    piece = ids[start * id_bytes : (start + capacity) * id_bytes]
                    pieces.append(
                        (row_index, start, len(piece) // id_bytes, num_tokens, piece)
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_bytes(docs["text"]).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class _CapacitySegmentTree:
    """Indexes bins by remaining capacity, using a segment tree whose nodes store their subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._windows[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None if no bin fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._windows[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._windows[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to its best-fit bin in order, yielding the zero-based bin id and the offset within it."""
    bins, num_bins = _CapacitySegmentTree(capacity), 0
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        bin_id, remaining = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def _with_unique_piece_keys(df: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Add `place`, the `piece` hash plus an offset that distinguishes duplicate rows of the same piece.

    Rows are numbered without their token payload, and pieces with more than `max_rows_per_key` rows are salted.
    """
    keys = df.drop("row")
    hot_keys = find_hot_keys(
        keys.groupBy("piece").count(), ["piece"], "count", max_rows_per_key
    )
    copy_index = (
        F.row_number().over(
            Window.partitionBy("piece", SALT).orderBy("content", "row_no")
        )
        - 1
    )
    offsets = add_salt(keys, hot_keys, ["row_no"]).withColumn(
        "shift", F.col(SALT).cast("long") * max_rows_per_key + copy_index
    )
    offsets = stage(
        offsets.filter("shift > 0").select("piece", "row_no", "shift"), "copies"
    )
    return df.join(offsets, ["piece", "row_no"], "left").withColumn(
        "place", F.expr("piece + coalesce(shift, 0)")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 4096
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. Pieces are contiguous from offset 0.

    Only `doc_id`, `start` and `length` are required; other columns are passed through. Each shard leaves
    about one partially filled sequence, so larger shards waste less space but use more memory. The output
    is independent of input partitioning, unless a single id has more than `pieces_per_shard` rows.

    Rows with the same `doc_id` and `start`, such as upsampled copies from a mix, go to different shards
    where possible. If they shared a sequence, a model would simply copy the second from the first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the row number so that task retries assign identical rows to the same shards as before.
    key_exprs = [
        "shiftright(xxhash64(doc_id, start), 1) AS piece",
        "monotonically_increasing_id() AS row_no",
    ]
    staged = stage(
        pieces.selectExpr(*key_exprs, "xxhash64(*) AS content", "struct(*) AS row"),
        "pieces",
    )
    num_shards = max(1, -(-staged.count() // pieces_per_shard))
    shard_col = private_name("shard")
    hash_col = private_name("content")
    sharded = _with_unique_piece_keys(staged, pieces_per_shard).select(
        "row.*",
        F.pmod("place", F.lit(num_shards)).cast("int").alias(shard_col),
        F.col("content").alias(hash_col),
    )
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
        (hash_col, "ascending"),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = np.array(
            list(pack_best_fit(shard["length"].to_pylist(), capacity))
        ).T
        packed = shard.append_column(
            "sequence_id", pa.array(bin_ids * num_shards + shard[shard_col][0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets)).drop_columns(
            [shard_col, hash_col]
        )

    schema = pieces.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    num_partitions = max(
        get_shuffle_partitions(pieces.sparkSession), -(-num_shards // _SHARDS_PER_TASK)
    )
    return (
        sharded.repartitionById(num_partitions, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema.toNullable())
    )


def assemble_sequences(
    packed: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Return one row per sequence with its `tokens` count and its pieces' `doc_ids`, `offsets` and concatenated `ids`.

    The ids are padded to `capacity` unless the token count is a power of two, since those lengths batch well.
    """
    pieces = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), pieces
    )
    concat_expr = "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece))"
    padded_size_expr = (
        f"int(IF(bit_count(tokens) = 1, tokens, {capacity:d})) * {id_bytes:d}"
    )
    return sequences.selectExpr(
        "sequence_id",
        "tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concat_expr}, {padded_size_expr}, X'{pad_id.to_bytes(id_bytes, 'little').hex()}') AS ids",
    )
