"""Tests for source mixing against hand-computed targets and an iterative redistribution reference."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_multiset, table
from touchline.llm import queries
from touchline.llm.mixing import plan_mix

SCHEMA = "doc_id long, text string, source string"


def expected_capped_targets(sizes):
    weights = {
        source: (3, 1, 2)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_handles_edge_case_rows_and_skewed_sources(spark, as_if_large):
    counts = {
        "b": 400,
        "B": 20,
        "é": 90,
        "😀": 60,
        "\N{FULLWIDTH LATIN SMALL LETTER A}": 100,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents = [
        (n, "word\t" * (1 + n % 9), source) for n, source in enumerate(sources)
    ]
    documents += [
        documents[0],
        (None, "a b", "b"),
        (900, None, "b"),
        (901, " ", "void"),
        (902, "w " * 300, "b"),
    ]
    docs = table(spark, documents, SCHEMA)
    mix = plan_mix(docs, (3, 1, 2))
    report = mix.report().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len((text or "").split())
    targets = expected_capped_targets(sizes)
    for row in report:
        sampling_rate = row.target / max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
        sampled_sizes[row.source] += row.size * row.copies
    assert len(report) == len(documents) and sampled_sizes == pytest.approx(
        targets, rel=0.03
    )
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )


def test_named_weights_set_targets_regardless_of_partitioning(spark):
    docs = table(spark, [(n, "one two", "abc"[n % 3]) for n in range(300)], SCHEMA)
    report_df, repartitioned_report_df = (
        plan_mix(df, {"a": 9, "b": 1}, budget=0.8).report()
        for df in (docs, docs.repartition(5))
    )
    assert dict(report_df.select("source", "target").distinct().collect()) == {
        "a": 400,
        "b": 80,
        "c": 0,
    }
    assert to_multiset(report_df) == to_multiset(repartitioned_report_df)


def test_empty_table(spark):
    docs = table(spark, [], SCHEMA)
    assert plan_mix(docs, [1]).apply(docs).collect() == []


def test_query_meets_source_targets_within_tolerance(spark, data_root):
    documents = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    rows_by_id = {
        row.doc_id: row
        for row in queries.source_mixing(spark, str(data_root / "sf0.01")).collect()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for document in documents:
        row = rows_by_id[document["doc_id"]]
        assert (
            row.size == len(document["text"].encode().split())
            and row.taken <= 2 * row.size
        )
        sizes[document["source"]] += row.size
        sampled_sizes[document["source"]] += row.taken
    assert sampled_sizes == pytest.approx(expected_capped_targets(sizes), rel=0.06)
