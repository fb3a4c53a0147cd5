"""Tests for SimHash grouping and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    generate_documents_with_duplicates,
    load_sample_documents,
    table,
)
from touchline.llm import queries
from touchline.llm.components import connected_components
from touchline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(nodes, is_adjacent):
    root_by_node = {}
    for start in sorted(nodes):
        stack = [] if start in root_by_node else [start]
        while stack:
            root_by_node[node := stack.pop()] = start
            stack += [
                other
                for other in nodes
                if other not in root_by_node and is_adjacent(node, other)
            ]
    return root_by_node


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def brute_force_groups(documents):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    roots = reference_connected_components(
        {value for _, value in fingerprints}, within_hamming_distance(3)
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if roots[other_value] == roots[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_groups_match_brute_force(spark, as_if_large):
    documents = generate_documents_with_duplicates()
    rows = near_duplicate_groups(table(spark, documents)).collect()
    assert to_multiset(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in rows
    ) == to_multiset(brute_force_groups(documents))


def test_keeps_exactly_one_row_per_group(spark):
    documents = [
        *generate_documents_with_duplicates(),
        (None, "only text without an id"),
        (None, "only text without an id"),
    ]
    docs = table(spark, documents).selectExpr("*", "map(1, 2) AS `odd.name`")
    deduped_df = drop_near_duplicates(docs)
    roots = reference_connected_components(
        {fingerprint(text) for _, text in documents}, within_hamming_distance(3)
    )
    expected = {
        (canonical_id, roots[value])
        for _, value, canonical_id in brute_force_groups(documents)
    }
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, roots[fingerprint(row.text)]) for row in deduped_df.collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_linking_matches_brute_force_with_oversized_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(400):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(32, 64)]), rng.randint(1, max_distance + 2)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    roots_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, block_size=4)
    )
    expected = reference_connected_components(
        signed_values, within_hamming_distance(max_distance)
    )
    assert to_multiset(roots_df) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_connected_components_merges_long_chains_across_tasks(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:]),
        (999, 999),
    ]
    rng.shuffle(edges)
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_per_task=20
    )
    expected = reference_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert to_multiset(roots_df) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    expected = brute_force_groups(load_sample_documents(data_root / "sf0.001"))
    actual_df = queries.simhash_near_dedup(spark, str(data_root / "sf0.001"))
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
