"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    generate_documents_with_duplicates,
    load_sample_documents,
    table,
)
from touchline.llm import queries
from touchline.llm.anchors import HASH_BASE
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.suffix_sort import sort_suffixes

# With this base, the hash depends only on two sums of the bytes, so many strings collide.
WEAK_HASH_BASE = 2**62 + 1


def brute_force_dedup(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        )
        results[doc_id, text] = (
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
            spans,
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in documents]


def assert_matches_brute_force(spark, documents, window, **options):
    rows = remove_repeated_bytes(table(spark, documents), window, **options).collect()
    assert {row.runs for row in rows} <= {"runs"}
    actual = [
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed))) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(documents, window))


def test_brute_force_dedup_on_worked_example():
    expected = [(2, b"XY", ((1, 5),)), (1, b"abcdeab", ()), (3, b"z", ((1, 4),))]
    assert (
        brute_force_dedup([(2, "XabcdeY"), (1, "abcdeab"), (3, "zzzzz")], 4) == expected
    )


@pytest.mark.parametrize("window", [100, 7, 1])
def test_dedup_matches_brute_force(spark, window):
    assert_matches_brute_force(spark, generate_documents_with_duplicates(), window)


def test_oversized_anchor_groups_do_not_affect_results(spark, as_if_large):
    assert_matches_brute_force(
        spark, generate_documents_with_duplicates(2), 100, max_group=3
    )


def test_hash_collisions_do_not_affect_results(spark):
    documents = [
        row
        for row in generate_documents_with_duplicates(3)
        if len(row[1] or "") < 10_000
    ]
    assert_matches_brute_force(
        spark, documents, 30, max_group=400, hash_base=WEAK_HASH_BASE
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 100)


@pytest.mark.parametrize("base", [HASH_BASE, WEAK_HASH_BASE, 1])
def test_suffixes_are_sorted_within_their_groups(base):
    data = np.random.default_rng(0).choice([0, 97, 98], 600).astype(np.uint8)
    starts = np.arange(600)
    groups = np.repeat([1, 5, 6, 9], [1, 300, 2, 297])
    lengths = np.minimum(600 - starts, starts % 40)
    result = sort_suffixes(data, starts, lengths, groups, base)
    suffixes = [(groups[n], data[n : n + lengths[n]].tobytes()) for n in result.order]
    assert suffixes == sorted(suffixes) and sorted(result.order) == list(starts)
    pairs = zip(suffixes, suffixes[1:])
    assert list(result.common[1:]) == [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0]) for a, b in pairs
    ]


def test_query_on_sample_corpus(spark, data_root):
    documents = load_sample_documents(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            len(deduped) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, spans in brute_force_dedup(documents, 100)
        for num_removed in [sum(length for _, length in spans)]
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)
