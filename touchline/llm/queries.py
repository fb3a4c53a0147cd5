"""Predefined `(spark, data_dir)` queries that run each corpus operator on a full table and summarize its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, quality, simhash, top_k, toxicity
from touchline.llm.learning import is_held_out, select_training_labels
from touchline.llm.secret_examples import generate_synthetic_findings
from touchline.llm.secrets import SecretScanner
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.sources.tables import ensure_min_partitions

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path to the standard tokenizer in `folder`, falling back to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read(spark, data_dir, "documents"))


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_column) >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_column).alias("score"),
        predicted.alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when only the first occurrence of each 100-byte substring is kept."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the minimum id in its connected component.

    Edges connect fingerprints within Hamming distance 3.
    """
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line model fitted without the held-out labels."""
    labels = select_training_labels(read(spark, data_dir, "labels"), "quality")
    model = quality.fit_line_model(read(spark, data_dir, "documents"), labels)
    return _select_predictions(
        quality.score_quality(_read_documents(spark, data_dir), model),
        "quality",
        quality.QUALITY_THRESHOLD,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all candidate credentials and classify them with a random forest trained on synthetic findings."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        _read_documents(spark, data_dir)
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, return the top 10 other vectors by quantized inner product."""
    vectors = top_k.quantize(read(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the held-out labels."""
    labels = select_training_labels(read(spark, data_dir, "labels"), "toxic")
    lexicon = toxicity.fit_lexicon(read(spark, data_dir, "documents"), labels)
    return _select_predictions(
        toxicity.score_toxicity(_read_documents(spark, data_dir), lexicon),
        "toxicity",
        toxicity.THRESHOLD,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document when all occurrences of duplicated 35-word passages are dropped."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.length) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_pieces(
        _read_documents(spark, data_dir), resolve_tokenizer_path()
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix sized at 150% of the corpus, with at most two copies of each."""
    report = mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).report()
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
