"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "anchor copies count doc fingerprint kept label lone origin position quality removed root row runs score size "
    "spans start toxicity variant _parts _salt"
).split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéß"]


def prose(generator: random.Random, words: int) -> str:
    """Generate `words` random pseudo-words as sentences, with a few sentences per line."""
    parts = []
    for i in range(words):
        word = "".join(generator.choices(_SYLLABLES, k=generator.randint(1, 3)))
        separator = (
            ".\n" if i % 27 == 26 else ". " if i % 9 == 8 or i == words - 1 else " "
        )
        parts.append((word.capitalize() if i % 9 == 0 else word) + separator)
    return "".join(parts).strip()


def generate_documents_with_duplicates(seed: int = 1) -> list[Document]:
    """Generate exact duplicates, near-duplicates, shared passages and repetitive text, followed by edge cases."""
    rng = random.Random(seed)
    passages = [prose(rng, length) for length in (8, 20, 36, 60, 150)]
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(25)]
    for _ in range(45):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(
                [*passages, "edit", "\t \x0b"]
            )
        texts.append(" ".join(words))
    texts += [
        "la " * 300,
        "la " * 35,
        "x" * 700,
        "ab" * 50,
        (passages[1] + " ") * 6,
        "é\0 " * 90,
    ]
    texts.append(prose(rng, 30_000))
    documents = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_text = prose(rng, 80)
    edge_cases = [
        (600, None),
        (601, ""),
        (602, " \n"),
        (None, texts[3]),
        (None, None),
        (603, duplicate_text),
        (603, duplicate_text),
    ]
    return [*documents, *edge_cases, (604, prose(rng, 50)), (604, prose(rng, 50))]


def table(
    spark: SparkSession,
    documents: Sequence[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns whose names collide with operator columns."""
    df = spark.createDataFrame(documents, schema).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def load_sample_documents(data_dir: Path) -> list[Document]:
    """Load (doc_id, text) pairs from the sample corpus in `data_dir`."""
    return list(
        zip(
            *pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(sql).to_arrow_table()


def held_out_confusion_counts(
    scores_df: DataFrame, data_dir: Path, label_column: str
) -> Counter:
    """Count held-out documents by (label, prediction)."""
    labels_df = scores_df.sparkSession.read.parquet(str(data_dir / "labels.parquet"))
    return to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select(label_column, "predicted")
    )
