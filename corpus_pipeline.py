"""Pipeline that turns raw documents into packed training sequences.

Drops toxic documents and near-duplicates, masks secrets, resamples sources to their target weights,
then tokenizes and packs the result. Each stage reads the Parquet output of the previous stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, simhash, toxicity
from touchline.llm.documents import stage
from touchline.llm.learning import select_training_labels
from touchline.llm.queries import SOURCE_WEIGHTS, read, resolve_tokenizer_path
from touchline.llm.secret_examples import generate_synthetic_findings
from touchline.llm.secrets import SecretScanner
from touchline.sources.tables import ensure_min_partitions


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a lexicon fitted on the `labels` in `sf_dir`. Null and empty texts are kept."""
    lexicon = toxicity.fit_lexicon(
        docs, select_training_labels(read(spark, sf_dir, "labels"), "toxic")
    )
    return toxicity.drop_toxic(ensure_min_partitions(docs), lexicon)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Exact duplicates share a group, as do all null and blank texts."""
    return simhash.drop_near_duplicates(ensure_min_partitions(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`, if present. No rows are dropped, and null texts keep their count."""
    masked_df = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        ensure_min_partitions(docs)
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source, including null, approximates its target weight.

    Each row is sampled at most twice, and duplicates keep their original id.
    """
    return mixing.plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into pieces of 16-bit token ids and assign their sequence positions.

    A null or empty text yields only the end-of-text token.
    """
    return packing.pack_pieces(
        packing.tokenize_pieces(
            ensure_min_partitions(docs), resolve_tokenizer_path(), id_bytes=2
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Extra columns are passed through until the packing stage. Empty input produces empty output.
    """
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
