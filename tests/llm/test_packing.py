"""Tests for sequence packing: best-fit placement against a linear search, and round trips of token ids."""

from __future__ import annotations

import os
import random
import string
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    generate_documents_with_duplicates,
    load_sample_documents,
    table,
)
from touchline.llm import queries
from touchline.llm.packing import (
    _TokenEncoder,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    tokenize_pieces,
)

PIECES_SCHEMA = "doc_id long, start long, length long"


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_best_fit_matches_linear_search(capacity):
    rng = random.Random(capacity)
    lengths = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
    free_by_window = {}
    for length, (window, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        best_fit_space = min(
            (free for free in free_by_window.values() if free >= length),
            default=capacity,
        )
        assert (
            free_by_window.get(window, capacity) == best_fit_space == capacity - offset
        )
        free_by_window[window] = best_fit_space - length


@pytest.mark.parametrize(
    ("name", "id_bytes"), [(queries.TOKENIZER_FILENAME, 2), ("byte_bpe_50k.json", 4)]
)
def test_sequences_contain_every_token_exactly_once(spark, name, id_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    edge_case_text = "It 's a<|endoftext|>b ΟΔΟΣ İ e \N{COMBINING ACUTE ACCENT}x\N{NO-BREAK SPACE}y\x1cz 12"
    documents = [*generate_documents_with_duplicates(), (700, edge_case_text)]
    pieces_df = tokenize_pieces(table(spark, documents), path, 300, id_bytes=id_bytes)
    actual = []
    for row in assemble_sequences(
        pack_pieces(pieces_df, 300, 100), 300, 9, id_bytes
    ).collect():
        ids = np.frombuffer(row.ids, f"<u{id_bytes}").tolist()
        assert ids[row.tokens :] == [9] * (
            0 if row.tokens.bit_count() == 1 else 300 - row.tokens
        )
        actual += [
            (doc_id, *ids[start:end])
            for doc_id, (start, end) in zip(
                row.doc_ids, pairwise([*row.offsets, row.tokens])
            )
        ]
    tokenized = [
        (doc_id, expected_token_ids(tokenizer, text)) for doc_id, text in documents
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *ids[start : start + 300])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 300)
    )


def test_per_word_encoding_matches_tokenizer_on_random_text():
    encoder = _TokenEncoder(Tokenizer.from_file(queries.resolve_tokenizer_path()), 4)
    rng = random.Random(1)
    cache = {}
    parts = [
        *string.printable,
        *"éÉßİǅªΣ中😀\xa0\x85\x1f\0",
        "\N{COMBINING ACUTE ACCENT}",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    parts += ["<|ENDOFTEXT|>", "The", "word", " ", ". "] * 8
    assert encoder.works_by_word()
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=12)).encode()
        assert encoder.by_word(text, cache) == encoder.whole(text)


def test_per_word_encoding_matches_tokenizer_on_latin_characters():
    encoder = _TokenEncoder(Tokenizer.from_file(queries.resolve_tokenizer_path()), 2)
    for char in map(chr, range(0x300)):
        text = f"{char} {char}{char} Ab{char}é {char}ß. x{char}!?".encode()
        assert encoder.by_word(text, {}) == encoder.whole(text)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = table(
        spark, [(n % 150, 0, 1 + n * 7 % 50) for n in range(200)], PIECES_SCHEMA
    )
    assert to_multiset(pack_pieces(pieces_df, 64, 40)) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 64, 40)
    )


def test_hot_key_is_spread_across_shards(spark):
    packed_df = pack_pieces(table(spark, [(1, 0, 1)] * 400, PIECES_SCHEMA), 1000, 20)
    sizes = [row["count"] for row in packed_df.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 130


def test_duplicate_documents_are_packed_into_different_sequences(spark, as_if_large):
    pieces = [(n, 0, 1 + n % 9) for n in range(100) for _ in range(1 + n % 3)] + [
        (None, 0, 5)
    ] * 2
    packed_rows = pack_pieces(
        spark.createDataFrame(pieces, PIECES_SCHEMA), 64, 50
    ).collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(pieces)
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) == len(pieces)


def test_accepts_empty_table_and_rejects_token_id_overflow(spark):
    assert (
        pack_pieces(
            tokenize_pieces(table(spark, []), queries.resolve_tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_pieces(table(spark, []), queries.resolve_tokenizer_path(), id_bytes=1)


def test_query_packs_entire_sample_corpus_with_little_padding(spark, data_root):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    packed_rows = (
        queries.sequence_packing(spark, str(data_root / "sf0.01"))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = [
        (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
        for doc_id, text in load_sample_documents(data_root / "sf0.01")
        for ids in [np.array(expected_token_ids(tokenizer, text), "<u4")]
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    sequences = [
        list(rows) for _, rows in groupby(packed_rows, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and total <= 4096
    assert sum(row.length for row in packed_rows) > 0.99 * 4096 * len(sequences)
