"""Tests for the line-quality CRF: marginals against brute-force enumeration, and accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import held_out_confusion_counts, prose, table
from touchline.llm import queries
from touchline.llm.learning import sample_labelled_documents, select_training_labels
from touchline.llm.quality import (
    LINE_FEATURES,
    LineCRF,
    fit_crf,
    fit_line_model,
    score_quality,
    add_neighbour_features,
)

LABELS_SCHEMA = "doc_id long, label int"


def junk(generator, words):
    """Generate low-quality text: uppercase pseudo-words separated by exclamation marks."""
    return prose(generator, words).upper().replace(" ", "!! ")


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 1, 6])
    model = LineCRF.of(rng.normal(size=3 * len(LINE_FEATURES) + 5))
    features = rng.normal(size=(lengths.sum(), len(LINE_FEATURES))) / 3
    expected = []
    for emissions in np.split(
        add_neighbour_features(features, lengths) @ model.weights,
        np.cumsum(lengths)[:-1],
    ):
        label_sequences = np.array(list(product([0, 1], repeat=len(emissions))), int)
        scores = [
            labels @ emissions
            + sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in label_sequences
        ]
        expected.extend(np.exp(scores) @ label_sequences / np.exp(scores).sum())
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(0, 2, 200), 20)
    features = rng.normal(size=(len(labels), len(LINE_FEATURES)))
    features[:, 0] += labels
    model = fit_crf(features[:2000], labels[:2000], np.full(20, 100))
    accuracy = np.mean(
        (model.marginals(features[2000:], np.full(20, 100)) > 0.5) == labels[2000:]
    )
    assert accuracy > 0.88 > 0.75 > np.mean((features[2000:, 0] > 0.5) == labels[2000:])


def test_quality_score_is_fraction_of_good_text(spark):
    rng = random.Random(3)
    training_rows = [(n, (prose if n % 3 else junk)(rng, 120)) for n in range(90)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(90)], LABELS_SCHEMA
    )
    model = fit_line_model(table(spark, training_rows), labels_df)
    mixed_text = f"{prose(rng, 162)}\n\n{junk(rng, 135)}"
    edge_cases = [
        (1, mixed_text),
        (1, mixed_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, junk(rng, 50)),
    ]
    scored_df = score_quality(
        table(spark, [*edge_cases, (None, prose(rng, 60_000))]), model
    )
    long_row, mixed_row, duplicate_row, *blank_rows, bad_row = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert [round(probability) for probability in mixed_row.line_quality] == [1] * 6 + [
        0
    ] * 5
    assert mixed_row == duplicate_row and mixed_row.quality == pytest.approx(
        mixed_text.index("\n\n") / len(mixed_text), abs=0.08
    )
    assert [(row.quality, row.line_quality) for row in blank_rows] == [(0, [])] * 3
    assert bad_row.quality < 0.1 and long_row.quality > 0.9


def test_long_documents_do_not_dominate_training_sample(spark):
    rng = random.Random(4)
    training_rows = [
        (n, prose(rng, 27 * 400) if n else junk(rng, 27 * 20)) for n in range(8)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n > 0)) for n in range(8)], LABELS_SCHEMA
    )
    model = fit_line_model(table(spark, training_rows), labels_df, max_lines=300)
    scored_df = score_quality(
        table(spark, [(1, prose(rng, 100)), (2, junk(rng, 100))]), model
    )
    good_row, bad_row = scored_df.orderBy("doc_id").collect()
    assert good_row.quality > 0.9 and bad_row.quality < 0.1


def test_model_fitted_without_labels_gives_neutral_score(spark):
    model = fit_line_model(table(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        score_quality(table(spark, [(1, "One line.\nAnother.")]), model).first().quality
        == 0.5
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_sample_respects_limit_and_excludes_held_out_and_conflicting_labels(spark):
    docs = table(spark, [(n, "text") for n in [*range(100), 1, None]])
    labels_df = spark.createDataFrame(
        [*((n, 1) for n in range(100)), (1, 1), (2, 0), (None, 0), (100, 7)],
        LABELS_SCHEMA,
    )
    training_labels_df = select_training_labels(labels_df, "label")
    ids = sorted(
        row.doc_id
        for row in sample_labelled_documents(docs, training_labels_df, 1000).collect()
    )
    assert ids == [n for n in range(100) if zlib.crc32(str(n).encode()) % 5 and n != 2]
    assert sample_labelled_documents(docs, training_labels_df, 10).count() == 10


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    confusion = held_out_confusion_counts(
        queries.quality_scores(spark, str(data_dir)), data_dir, "quality"
    )
    assert (
        confusion[1, 0] < 0.02 * confusion[1, 1]
        and confusion[0, 1] < 0.1 * confusion[0, 0]
    )
