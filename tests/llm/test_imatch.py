"""Tests for I-Match fingerprints: term filtering, sensitivity to edits and JVM-only execution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import prose, generate_documents_with_duplicates, table
from touchline.llm.imatch import build_lexicon, fingerprint_similarity, with_fingerprint

TEST_IDF_BAND = (1.0, 4.0)


def terms(text):
    return frozenset(re.findall(r"[^\W_]+", (text or "").lower()))


def test_first_signature_identifies_term_set_in_idf_band(spark):
    documents = [*generate_documents_with_duplicates(), (700, "!!"), (701, "??")]
    doc_freqs = Counter(term for _, text in documents for term in terms(text))
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if TEST_IDF_BAND[0] <= math.log(len(documents) / count) <= TEST_IDF_BAND[1]
    }
    docs = table(spark, documents)
    rows = with_fingerprint(docs, build_lexicon(docs, TEST_IDF_BAND)).collect()
    pairs = {
        (
            terms(row.text) & lexicon or terms(row.text) or row.text or "",
            row.fingerprint,
        )
        for row in rows
    }
    assert len(rows) == len(documents)
    assert (
        len(pairs)
        == len({hash_input for hash_input, _ in pairs})
        == len({fingerprint[:16] for _, fingerprint in pairs})
    )


def test_similarity_increases_with_text_overlap(spark):
    rng = random.Random(4)
    base_words, other_words = (prose(rng, 900).split() for _ in range(2))
    texts = [
        " ".join(base_words[:overlap] + other_words[overlap:])
        for overlap in (900, 880, 600, 0)
    ]
    docs = table(
        spark, list(enumerate([*texts, *(prose(rng, 900) for _ in range(40))]))
    )
    fingerprints_df = (
        with_fingerprint(docs, build_lexicon(docs, TEST_IDF_BAND))
        .filter("doc_id < 4")
        .orderBy("doc_id")
    )
    base_fingerprint = F.lit(fingerprints_df.first().fingerprint)
    similarity_df = fingerprints_df.select(
        fingerprint_similarity(base_fingerprint, fingerprints_df.fingerprint)
    )
    identical, edited, rewritten, unrelated = (
        row[0] for row in similarity_df.collect()
    )
    assert identical == 1 > edited > 0.8 > rewritten > 0.25 and unrelated < 0.1


def test_fingerprint_plan_has_no_python_udf_join_or_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    plan = (
        with_fingerprint(docs, build_lexicon(docs))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Join|Exchange|AS _lexicon", plan)


def test_empty_table(spark):
    docs = table(spark, [])
    assert with_fingerprint(docs, build_lexicon(docs)).collect() == []
