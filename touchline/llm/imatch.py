"""I-Match fingerprints with a randomised lexicon (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band, excluding
both stop words and typos. A text's first signature is the hash of its sorted distinct lexicon terms.
Because a single edit can change that hash, the lexicon is also randomly split into geometrically
shrinking subsets, and the text gets one signature from each of the smallest subsets it intersects.
Each depends on only a few terms, so the fraction of signatures two texts share tracks their overlap.

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import private_name, stage

# Natural-log IDF bounds: document frequencies from 1 in 20 to 1 in 100,000.
IDF_BAND = (3.0, 11.5)
SUBSET_SIGNATURES = 24
# Number of hash slots for counting terms. The lexicon uses one bit per slot, or 2 MB regardless of corpus size.
TERM_SLOTS = 1 << 24
# Number of subsets over which the subset size decays by a factor of e.
_SUBSET_DECAY = 16


def _extract_term_ids(text: Column) -> Column:
    """Hash each distinct lowercased alphanumeric token in the text to a non-negative id."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.transform(
        F.array_distinct(words), lambda word: F.shiftrightunsigned(F.xxhash64(word), 1)
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. Spark does not eliminate common subexpressions across lambdas."""
    return F.transform(F.array(value), fn)[0]


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Build a single-row bitmap (`bits`) of the terms within `idf_band`. Every row of `docs` counts as a document."""
    slots = docs.select(
        F.explode(_extract_term_ids(docs["text"])).alias("term")
    ).selectExpr(f"int(term % {TERM_SLOTS}) AS slot")
    in_band = (
        slots.groupBy("slot")
        .count()
        .filter(F.log(docs.count() / F.col("count")).between(*idf_band))
    )
    set_bits = in_band.selectExpr(
        "slot DIV 64 AS word", "shiftleft(1L, slot % 64) AS bits"
    )
    empty_bitmap = docs.sparkSession.range(TERM_SLOTS // 64).selectExpr(
        "id AS word", "0L AS bits"
    )
    bitmap = (
        set_bits.unionByName(empty_bitmap)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return stage(
        bitmap.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS bits"),
        "lexicon",
    )


def _compute_signatures(terms: Column, num_subsets: int) -> Column:
    """Compute signatures from sorted term ids. Subsets are id ranges, so they form contiguous slices, smallest first."""

    def hash_subsets(subset_ids: Column) -> Column:
        subset_starts = F.transform(
            F.slice(F.array_distinct(subset_ids), 1, num_subsets + 1),
            lambda x: F.array_position(subset_ids, x),
        )
        return _evaluate_once(
            F.array_append(subset_starts.cast("array<int>"), F.size(terms) + 1),
            hash_slices,
        )

    def hash_slices(boundaries: Column) -> Column:
        starts = F.slice(
            boundaries, F.lit(1), F.least(F.size(boundaries) - 1, F.lit(num_subsets))
        )
        return F.transform(
            starts,
            lambda start, i: F.xxhash64(
                F.slice(terms, start, boundaries[i + 1] - start)
            ),
        )

    subset_ids = F.transform(terms, lambda term: F.floor(F.log1p(term) * _SUBSET_DECAY))
    return F.array_prepend(
        _evaluate_once(subset_ids, hash_subsets), F.xxhash64(F.lit("all"), terms)
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    num_subsets: int = SUBSET_SIGNATURES,
) -> DataFrame:
    """Add the fingerprint of `text_col` as dash-separated hexadecimal signatures.

    The result depends only on the text and lexicon, so identical texts and duplicate rows always match. A text
    with no lexicon terms falls back to all its terms; one with no terms (including null or empty) is hashed whole.
    """
    bitmap_col = private_name("lexicon")
    text = F.coalesce(docs[text_col], F.lit(""))

    def in_lexicon(term: Column) -> Column:
        slot = (term % TERM_SLOTS).cast("int")
        return F.getbit(F.col(bitmap_col)[F.shiftright(slot, 6)], slot % 64) == 1

    def select_terms(terms: Column) -> Column:
        fallback = F.when(F.size(terms) > 0, terms).otherwise(
            F.array(F.shiftrightunsigned(F.xxhash64(text), 1))
        )
        return _evaluate_once(
            F.filter(terms, in_lexicon),
            lambda matched: F.when(F.size(matched) > 0, matched).otherwise(fallback),
        )

    signatures = _evaluate_once(
        F.sort_array(_evaluate_once(_extract_term_ids(text), select_terms)),
        lambda terms: _compute_signatures(terms, num_subsets),
    )
    fingerprint = F.lower(
        F.array_join(
            F.transform(signatures, lambda sig: F.lpad(F.hex(sig), 16, "0")), "-"
        )
    )
    # A scalar subquery sends the lexicon to each task once and avoids shuffling the texts.
    return (
        docs.withColumn(bitmap_col, lexicon.scalar())
        .withColumn(output_col, fingerprint)
        .drop(bitmap_col)
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of signatures shared by two fingerprints, from 0 to 1."""
    left = F.split(fingerprint, "-")
    right = F.split(other, "-")
    return F.size(F.array_intersect(left, right)) / F.greatest(
        F.size(left), F.size(right)
    )
