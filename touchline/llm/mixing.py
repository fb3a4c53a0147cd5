"""Mix sources to target weights by upsampling or downsampling their documents.

Each source gets a target word count and a sampling rate of target / size. A document is emitted
floor(rate) times, plus once more if its hash, scaled to [0, 1), is below the rate's fractional part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import WORD_PATTERN, private_name, stage
from touchline.operators.ordering import number_rows
from touchline.operators.skew import join_lookup


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many copies of each document to emit.

    Null is treated as a separate source. A source with no words or zero weight gets no copies. Rows
    with the same id and text all count towards their source's size and get the same number of copies.

    Attributes:
        sized: one row per document with its `size` in words.
        sources: one row per source with its `source_size`, `target` and sampling `seed`.
    """

    sized: DataFrame
    sources: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and the number of `copies` per document."""
        joined = join_lookup(self.sized, self.sources, ["origin"], size="documents")
        copies = _sample_copy_count(F.col("ticket"), F.col("rate"), F.col("seed"))
        return joined.select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit the planned number of copies of each row. `docs` must be the data the plan was built from."""
        source_key_col, plan_col, copy_col = map(
            private_name, ("origin", "plan", "copy")
        )
        plans = self.sources.select(
            F.col("origin").alias(source_key_col),
            F.struct("rate", "seed").alias(plan_col),
        )
        joined = join_lookup(
            docs.withColumn(source_key_col, _source_join_key()),
            plans,
            [source_key_col],
            spread_by=["doc_id", "text"],
        )
        copies = _sample_copy_count(
            _document_hash(), joined[plan_col]["rate"], joined[plan_col]["seed"]
        ).cast("int")
        return joined.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(source_key_col, plan_col, copy_col)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> MixPlan:
    """Build a sampling plan for `docs`, which must have a `source` column.

    Args:
        weights: weight per source; unlisted sources default to 0. A sequence is assigned cyclically
            to the sources in code point order, nulls last.
        budget: total words to allocate, as a multiple of the corpus word count.
        max_repeats: cap on each target, as a multiple of its source's size. Any excess is
            redistributed among the other sources by weight.
        seeds: candidate sampling seeds. Each source uses the seed that comes closest to its target,
            which keeps even small sources and those with a few very long documents on target.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id",
        _source_join_key().alias("origin"),
        word_count.alias("size"),
        _document_hash().alias("ticket"),
    )
    doc_sizes = stage(doc_sizes, "sizes")
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _with_sampling_targets(
        stage(_with_source_weights(totals, weights), "sources"), budget, max_repeats
    )

    def compute_seed_error(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("ticket"), F.col("rate"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    by_source = join_lookup(doc_sizes, targets, ["origin"], size="documents").groupBy(
        *targets.columns
    )
    return MixPlan(
        doc_sizes,
        stage(
            by_source.agg(
                F.array_min(F.array(*map(compute_seed_error, seeds)))["seed"].alias(
                    "seed"
                )
            ),
            "mix",
        ),
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_copy_count(doc_hash: Column, rate: Column, seed: Column) -> Column:
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(doc_hash, seed.cast("long")), 11) / 2.0**53
    )
    return F.floor(rate) + (uniform_sample < rate - F.floor(rate)).cast("long")


def _with_source_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        rows = [((source,), weight) for source, weight in zip(weights, values)]
        weights_df = totals.sparkSession.createDataFrame(
            rows, "origin struct<source: string>, weight double"
        )
        return totals.join(F.broadcast(weights_df), "origin", "left").fillna(
            0.0, ["weight"]
        )
    sort_keys = ["origin.source IS NULL", "origin.source"]
    ranked = number_rows(
        totals.withColumn("mix", F.lit(0)), ["mix"], sort_keys, "place"
    )
    return ranked.select(
        *totals.columns,
        F.lit(values)[(F.col("place") - 1) % len(values)].alias("weight"),
    )


def _with_sampling_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add `target` and `rate` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = cap > words_per_weight * weight
        remaining_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_uncapped = num_uncapped
    with_targets = sources.withColumn("target", F.least(cap, words_per_weight * weight))
    return with_targets.withColumn(
        "rate", F.expr("coalesce(try_divide(target, source_size), 0D)")
    )
