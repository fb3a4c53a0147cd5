"""Per-stage and end-to-end tests for the corpus pipeline. The toxic text and the secret token are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, documents):
    table(spark, documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: prose(rng, 2000 if n == 0 else 60) for n in range(30)}
    texts |= {
        30: "You stupid idiot, you pathetic loser.",
        31: texts[1],
        32: texts[0] + " more",
        33: 'Use token = "9f3a6c1e07b4d85290ac7e31f6b8d40c5a2e7913" here.',
        34: None,
        35: "",
        None: prose(rng, 40),
    }
    documents = [
        (n, text, None, ("a", None)[n == 33], text and len(text) or 0)
        for n, text in texts.items()
    ]
    write_tables(spark, tmp_path, documents + documents[2:4])
    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for name, transform in corpus_pipeline.STAGES:
        transform(spark, stage_dfs[-1], str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    raw_df, non_toxic_df, deduped_df, masked_df, mixed_df, packed_df = stage_dfs

    assert all(df.schema == raw_df.schema for df in stage_dfs[:-1])
    assert to_multiset(raw_df.select("doc_id")) - to_multiset(
        non_toxic_df.select("doc_id")
    ) == to_multiset([(30,)])
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (n,) for n in texts.keys() - {30, 31, 32, 35}
    )
    changed_df = masked_df.exceptAll(deduped_df).select("doc_id", "text", "n_chars")
    assert masked_df.count() == deduped_df.count() and to_multiset(
        changed_df
    ) == to_multiset([(33, 'Use token = "[SECRET]" here.', 28)])
    copy_counts = to_multiset(mixed_df.select("doc_id"))
    assert copy_counts[33,] == 2 and set(copy_counts.values()) == {1, 2}
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == copy_counts


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_sample_corpus_and_drops_most_toxic_documents(spark, data_root):
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.01"))
    toxic_df = spark.read.parquet(str(data_root / "sf0.01/labels.parquet")).filter(
        "toxic = 1"
    )
    assert (
        toxic_df.join(packed_df, "doc_id", "left_semi").count() < 0.2 * toxic_df.count()
    )
    assert packed_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[
        0
    ] == pytest.approx(4096, rel=0.01)
