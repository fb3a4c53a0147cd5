"""Tests for De Bruijn graph substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    generate_documents_with_duplicates,
    run_sql,
    table,
)
from touchline.llm import queries, queries_sql, substring_dedup
from touchline.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(documents, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in documents]
    ngrams_per_doc = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized, ngrams_per_doc):
        removed_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), b" ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        ).decode()


def assert_matches_brute_force(spark, documents, window, **options):
    rows = remove_repeated_passages(
        table(spark, documents), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, sum(span.length for span in row.removed), row.kept)
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(documents, window))


def test_removes_all_occurrences_regardless_of_whitespace(spark):
    docs = table(
        spark, [(1, "x a b c y"), (2, "a\tb \n c"), (3, "A b c"), (4, "p q r - p q r")]
    )
    rows = remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == ["x y", "", "A b c", "-"]
    assert [tuple(span) for span in rows[3].removed] == [(0, 3), (4, 3)]


@pytest.mark.parametrize("window", [35, 1])
def test_matches_brute_force(spark, window):
    assert_matches_brute_force(spark, generate_documents_with_duplicates(), window)


def test_matches_brute_force_with_hot_keys(spark, as_if_large):
    assert_matches_brute_force(spark, generate_documents_with_duplicates(2), 12)


def test_hash_collisions_are_resolved_by_comparing_words(spark):
    # Base 1 forces collisions because the hash then ignores letter and word order.
    colliding_documents = [
        (700, "a b c d e f"),
        (701, "b a c d e f"),
        (702, "on to it"),
        (703, "no it to"),
        (704, "it ot no"),
    ]
    documents = [
        row
        for row in generate_documents_with_duplicates(3)
        if len(row[1] or "") < 10_000
    ]
    assert_matches_brute_force(spark, documents + colliding_documents, 3, hash_base=1)


def test_repeated_edges_are_compacted_into_paths_between_junctions(spark, monkeypatch):
    original_verify = substring_dedup._verify
    run_lengths = []

    def verify_spy(candidates_df, *args):
        run_lengths.extend(
            (row.doc, run % 2**32)
            for row in candidates_df.collect()
            for run in row.runs
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(substring_dedup, "_verify", verify_spy)
    words = [f"w{n}" for n in range(300)]
    assert_matches_brute_force(
        spark,
        [
            (1, " ".join(words)),
            (2, " ".join(words)),
            (3, " ".join(["other", *words[100:200]])),
        ],
        35,
    )
    assert sorted(run_lengths) == [
        (1, 66),
        (1, 100),
        (1, 100),
        (2, 66),
        (2, 100),
        (2, 100),
        (3, 66),
    ]


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 35)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        queries.substring_dedup(spark, str(data_dir)),
        run_sql(queries_sql.SUBSTRING_DEDUP, data_dir),
    )
