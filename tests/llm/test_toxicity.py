"""Tests for text normalization and lexicon matching and fitting. The toxic sentences are synthetic test data."""

from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import held_out_confusion_counts, prose, table
from touchline.llm import queries
from touchline.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    normalize_text,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, label int"


def collect_toxicity_scores(spark, texts, lexicon):
    scored_df = score_toxicity(table(spark, list(enumerate(texts))), lexicon)
    return [row.toxicity for row in scored_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You  1D10T, m0r0n!!", "you idiot moron"),
        ("$tup!d tr@sh lo$er$$$", "stupid trash loser"),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            "idiot",
        ),
        ("«ＬＯＳ\N{ZERO WIDTH SPACE}ＥＲ» déjà", "loser déjà"),
        ("room 455 costs $5, @jerk", "room 455 costs 5 jerk"),
        ("", ""),
    ],
)
def test_normalize_text(text, folded):
    assert normalize_text(text) == folded


def test_score_normalizes_weighted_matches_by_length_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 2.0, "idiot*": 3.0, "shut up": 1.0}, ["trash can*"], bias=-1.0
    )
    cases = {
        "trash, trash and 1diots": (7, 4),
        "trashy antidiot": (0, 2),
        "Trash cans hold trash": (2, 4),
        "shut\n up": (1, 2),
        "trash " + "word " * 200_000: (2, 200_001),
        "": (0, 0),
        None: (0, 0),
    }
    expected = [
        1 / (1 + math.exp(1 - weight / ((num_words + 150) / 70) ** 0.75))
        for weight, num_words in cases.values()
    ]
    assert collect_toxicity_scores(spark, cases, lexicon) == pytest.approx(expected)


def test_only_toxic_rows_are_dropped(spark):
    clean_rows = [
        (1, "Put it in the trash can."),
        (1, "Put it in the trash can."),
        (2, None),
        (None, ""),
    ]
    docs_df = table(spark, [*clean_rows, (3, "You stup1d, pathetic l0ser.")])
    filtered_df = drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and [row[:2] for row in filtered_df.collect()] == clean_rows
    )


def test_stems_are_learned_from_labels(spark):
    rng = random.Random(1)

    def generate_text(is_toxic):
        return prose(rng, 100) + "".join(
            f" Xyqu{prose(rng, 1)}" for _ in range(4 * is_toxic)
        )

    labels = [(n, int(n % 8 == 0)) for n in range(160)]
    docs_df = table(
        spark,
        [
            *((n, generate_text(is_toxic)) for n, is_toxic in labels),
            (1, None),
            (None, ""),
        ],
    )
    lexicon = fit_lexicon(
        docs_df, spark.createDataFrame([*labels, (None, 1), (3, None)], LABELS_SCHEMA)
    )
    assert lexicon.weights.keys() - ENGLISH_LEXICON.weights.keys() == {"xyqu*"}
    toxic_score, clean_score = collect_toxicity_scores(
        spark, [generate_text(True), generate_text(False)], lexicon
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_empty_tables_and_lexicons(spark):
    docs_df = table(spark, [])
    assert (
        fit_lexicon(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
        == ENGLISH_LEXICON
    )
    assert drop_toxic(docs_df).collect() == []
    assert collect_toxicity_scores(spark, ["anything"], Lexicon({}, bias=0.0)) == [0.5]


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    confusion = held_out_confusion_counts(
        queries.toxicity_scores(spark, str(data_root / "sf0.1")),
        data_root / "sf0.1",
        "toxic",
    )
    assert (
        confusion[0, 1] < 0.01 * confusion[0, 0]
        and confusion[1, 0] < 0.15 * confusion[1, 1]
    )
