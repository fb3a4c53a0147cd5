"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

A line's emission score uses its own features and those of the adjacent lines, and transition weights
model dependencies between adjacent labels. Forward-backward computes each line's marginal probability
of being good. Document quality is the mean of these probabilities, weighted by line length.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import make_text_udf, with_struct_fields
from touchline.llm.learning import sample_labelled_documents, minimize, sigmoid

QUALITY_THRESHOLD = 0.3
LINE_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "stuttered_words",
    "repeated_words",
    "word_length",
    "line_length",
    "starts_a_sentence",
    "ends_a_sentence",
    "repeated_line",
)
# Sampled documents are concatenated and split into chains of this many lines. Labels are per
# document, so the model only sees label changes at document boundaries.
_TRAINING_CHAIN_LENGTH = 32

_PUNCTUATION = ".,;:'\"-()?"
_CHAR_CLASSES = {
    "A": string.ascii_uppercase,
    "0": string.digits,
    ".": _PUNCTUATION,
    "#": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}
_BYTE_TO_CHAR_CLASS = bytes.maketrans(
    "".join(_CHAR_CLASSES.values()).encode(),
    "".join(code * len(chars) for code, chars in _CHAR_CLASSES.items()).encode(),
)
_CHAR_CLASS_CODES = "".join(_CHAR_CLASSES).encode()


@dataclass(frozen=True)
class LineCRF:
    """A fitted linear-chain CRF over document lines.

    Attributes:
        weights: emission weights of the "good" label for the `LINE_FEATURES` of the previous, current
            and next line, followed by a bias term.
        transitions: transition weights indexed by current and next label, where 0 is bad and 1 is good.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> LineCRF:
        """Build a model from a flat vector of emission weights followed by transition weights."""
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each line's probability of being good, for concatenated chains of the given `lengths`."""
        _, forward, backward = self.messages(
            add_neighbour_features(features, lengths), lengths
        )
        return sigmoid(np.diff(forward + backward)[:, 0])

    def messages(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log-space emission scores, forward messages and backward messages, each shaped (lines, labels)."""
        emissions = np.column_stack([np.zeros(len(inputs)), inputs @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        ends = np.cumsum(lengths)
        for step in range(1, lengths.max(initial=0)):
            ends = ends[lengths > step]
            lengths = lengths[lengths > step]
            idx = ends - lengths + step
            before = forward[idx - 1]
            forward[idx] += np.logaddexp(
                before[:, :1] + self.transitions[0], before[:, 1:] + self.transitions[1]
            )
            idx = ends - 1 - step
            after = emissions[idx + 1] + backward[idx + 1]
            backward[idx] = np.logaddexp(
                after[:, :1] + self.transitions[:, 0],
                after[:, 1:] + self.transitions[:, 1],
            )
        return emissions, forward, backward


def _split_nonblank_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.splitlines()) if line]


def _extract_line_features(lines: list[bytes]) -> Iterator[list[float]]:
    """Yield the `LINE_FEATURES` of each line, scaled to roughly [0, 1].

    Square roots amplify small character-class ratios.
    """
    seen = set()
    for line in lines:
        words, char_classes = line.split(), line.translate(_BYTE_TO_CHAR_CLASS)
        yield [
            *(
                math.sqrt(char_classes.count(code) / len(line))
                for code in _CHAR_CLASS_CODES
            ),
            sum(map(operator.eq, words, words[1:])) / max(len(words) - 1, 1),
            1 - len(set(words)) / len(words),
            min(len(line) / len(words), 20) / 10,
            math.log(len(words)) / 5,
            float(char_classes.startswith(b"A")),
            float(line.endswith((b".", b"!", b"?", b'"'))),
            float(line in seen),
        ]
        seen.add(line)


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the previous, current and next line's features, plus a bias column.

    At a chain boundary, the current line's features replace those of the missing neighbour.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    idx = np.arange(len(features))
    prev_idx = np.maximum(idx - 1, ends - np.repeat(lengths, lengths))
    next_idx = np.minimum(idx + 1, ends - 1)
    return np.column_stack(
        [features[prev_idx], features, features[next_idx], np.ones(len(features))]
    )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 0.1
) -> LineCRF:
    """Fit a CRF to the line `labels` by maximum likelihood with an L2 `penalty`. Chains must be non-empty."""
    inputs = add_neighbour_features(features, lengths)
    last_idx = np.cumsum(lengths) - 1
    pair_idx = np.setdiff1d(np.arange(len(labels)), last_idx)
    observed = np.append(
        labels @ inputs,
        np.bincount(2 * labels[pair_idx] + labels[pair_idx + 1], minlength=4),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineCRF.of(parameters)
        emissions, forward, backward = model.messages(inputs, lengths)
        log_normalizers = np.logaddexp(*forward[last_idx].T)
        forward -= np.repeat(log_normalizers, lengths)[:, None]
        pair_probs = np.exp(
            forward[pair_idx, :, None]
            + model.transitions
            + (emissions + backward)[pair_idx + 1, None, :]
        )
        expected = np.append(
            np.exp(forward[:, 1] + backward[:, 1]) @ inputs, pair_probs.sum(axis=0)
        )
        loss = (
            log_normalizers.sum()
            - observed @ parameters
            + penalty * parameters @ parameters / 2
        )
        return loss, expected - observed + penalty * parameters

    return LineCRF.of(minimize(objective, np.zeros(len(observed))))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 40_000,
) -> LineCRF:
    """Fit a CRF on a bounded sample of labelled documents. Each line inherits its document's label.

    Args:
        labels: `doc_id` and `label`, where 1 is good. With no usable labels, every line gets probability 0.5.
        max_documents: maximum number of documents to sample.
        max_lines: maximum number of lines to sample. Their features are collected to the driver, but not
            their text. Documents contribute a chain's worth of lines round-robin, starting at a random
            offset, so that a very long document cannot dominate the sample.
    """

    def extract_features(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                list(_extract_line_features(_split_nonblank_lines(text)))
                for text in texts
            ],
            pa.list_(pa.list_(pa.float64())),
        )

    sample = sample_labelled_documents(docs, labels, max_documents)
    line_features = make_text_udf(extract_features, "array<array<double>>")(
        sample["text"]
    )
    lines = sample.select(
        F.xxhash64("doc_id").alias("place"), "label", line_features.alias("lines")
    ).selectExpr(
        "place",
        "label",
        "size(lines) AS n_lines",
        "posexplode(lines) AS (line_no, features)",
    )
    sampling_round = F.expr(
        f"pmod(line_no - place % n_lines, n_lines) DIV {_TRAINING_CHAIN_LENGTH}"
    )
    lines = lines.orderBy(sampling_round, "place", "line_no").limit(max_lines).toArrow()
    matrix = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
    )
    lengths = np.bincount(np.arange(len(matrix)) // _TRAINING_CHAIN_LENGTH)
    return fit_crf(matrix, lines["label"].to_numpy(), lengths)


def score_quality(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Add `quality`, a score in [0, 1], and `line_quality`, each non-blank line's probability of being good.

    Every row, including duplicates, is scored on its text alone. Null, empty or blank text scores 0.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        documents = [_split_nonblank_lines(text) for text in texts]
        lengths = np.array([len(lines) for lines in documents], int)
        features = np.array(
            [row for lines in documents for row in _extract_line_features(lines)], float
        )
        probs = model.marginals(features.reshape(-1, len(LINE_FEATURES)), lengths)
        doc_idx = np.repeat(np.arange(len(texts)), lengths)
        sizes = np.array([len(line) for lines in documents for line in lines], float)
        weighted_sum, total_size = (
            np.bincount(doc_idx, weights, len(texts))
            for weights in (sizes * probs, sizes)
        )
        line_quality = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), probs)
        return pa.StructArray.from_arrays(
            [weighted_sum / np.maximum(total_size, 1), line_quality],
            ["quality", "line_quality"],
        )

    score_udf = make_text_udf(
        score_batch, "struct<quality: double, line_quality: array<double>>"
    )
    return with_struct_fields(docs, docs, score_udf(docs["text"]))
