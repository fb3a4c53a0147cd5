"""Near-duplicate detection with SimHash, using deletion variants of fingerprint segments as join keys.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs
in at most one bit. Each segment is therefore indexed once per bit with that bit as a wildcard, equal
variants are joined, and the full distance is verified. Only distinct fingerprints are compared, so
exact duplicates add no comparisons, and edges are contracted to star graphs within each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from touchline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    stage,
    make_text_udf,
)
from touchline.operators.skew import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Approximate block size for comparing fingerprints that share a variant.
BLOCK_SIZE = 512
_FINGERPRINT_BITS = 64
_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text` as a long: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than `shingle_words` words forms a single shingle, and
    null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(doc_text, shingle_words) for doc_text in texts
                ),
                "<i8",
            )
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return contracted edges between near-duplicate `fingerprint` values.

    They form the same connected components as the graph of all pairs within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    boundaries = [
        _FINGERPRINT_BITS * n // num_segments for n in range(num_segments + 1)
    ]
    masks = [
        (1 << end) - (1 << start) - (1 << bit)
        for start, end in pairwise(boundaries)
        for bit in range(start, end)
    ]
    masks = ", ".join(f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64))
    variants = distinct_fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({masks})) AS (wildcard, mask)"
    ).selectExpr("wildcard", "fingerprint & mask AS segment", "fingerprint")
    variant_key = ["wildcard", "segment"]
    variant_counts = variants.groupBy(*variant_key).agg(
        F.count("*").alias("members"),
        F.expr("sum(getbit(fingerprint, wildcard)) AS ones"),
    )
    # Identical segments share all their variants, so compare them only under the first one.
    needs_comparison = f"members > 1 AND (ones NOT IN (0, members) OR wildcard IN ({', '.join(map(str, boundaries))}))"
    shared_variants = stage(
        variant_counts.filter(needs_comparison).drop("ones"), "shared-variants"
    )
    candidates = join_lookup(
        variants, shared_variants, variant_key, size="members"
    ).selectExpr("*", f"ceil(members / {block_size:d}) AS blocks")
    blocks = candidates.groupBy(
        *variant_key, "blocks", F.expr("pmod(xxhash64(fingerprint), blocks) AS block")
    )
    blocks = stage(
        blocks.agg(F.collect_list("fingerprint").alias("prints")), "variant-blocks"
    )
    replicated_blocks = blocks.selectExpr(
        *variant_key,
        "explode(sequence(block, blocks - 1)) AS block",
        "prints AS others",
    )

    def find_near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for left, right in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                left_idx, right_idx = np.nonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= max_distance
                )
                yield np.array([left[left_idx], right[right_idx]])

    block_pairs = blocks.join(replicated_blocks, [*variant_key, "block"]).select(
        "prints", "others"
    )
    return block_pairs.mapInArrow(
        lambda batches: contract_edges(find_near_pairs(batches)), EDGE_SCHEMA
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the key and id of its group's representative as `leader`."""
    fingerprint = simhash(docs["text"], shingle_words).alias("fingerprint")
    fingerprints = stage(
        docs.select("doc_id", *document_key(docs), fingerprint), "fingerprints"
    )
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = stage(with_roots, "rooted-fingerprints")
    representatives = stage(
        with_roots.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        ),
        "leaders",
    )
    group_lookup = stage(
        join_lookup(with_roots, representatives, ["root"], size="size").select(
            "fingerprint", "leader", "copies"
        ),
        "led",
    )
    return join_lookup(fingerprints, group_lookup, ["fingerprint"], size="copies").drop(
        "copies"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows are preserved.
    Rows are linked only by fingerprint, not by id, and a group whose ids are all null has a null `component_id`.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row with the minimum id from each of the `near_duplicate_groups`."""
    is_representative = F.expr("doc = leader.doc AND variant = leader.variant AS leads")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, is_representative)
        .count()
    )
    duplicate_keys = stage(key_counts.filter("NOT leads OR count > 1"), "surplus")
    unique_representatives = join_documents(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("leads").isEmpty():
        return unique_representatives
    tied_representatives = join_documents(
        docs, duplicate_keys.filter("leads"), "left_semi"
    )
    row = F.struct(tied_representatives["*"])
    # Break ties on the row's JSON representation, since not every column type is orderable.
    deduplicated = tied_representatives.groupBy(
        *document_key(tied_representatives)
    ).agg(F.min_by(row, F.to_json(row)).alias("row"))
    return unique_representatives.union(deduplicated.select("row.*"))
