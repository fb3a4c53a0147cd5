"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation.

A text's log-odds are a bias plus the sum of its match weights, normalized by a power of its length. Matches
inside an allowlisted phrase, such as "trash can", are ignored. `fit_lexicon` extends and reweights a
lexicon from labelled documents, which allows it to cover other languages.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import stage, make_text_udf
from touchline.llm.learning import sample_labelled_documents, minimize, sigmoid

THRESHOLD = 0.5
DEFAULT_WEIGHT = 6.0
# Smoothing added to every word count, so that a single match does not flag a very short text as toxic.
_PADDING_WORDS = 150
# Length is measured in these units and scaled sublinearly, so that a long text does not fully dilute a toxic passage.
_REFERENCE_WORD_COUNT = 70
_LENGTH_EXPONENT = 0.75

# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁαβεικνορτυχ", "abekmhopctyxsijdabeikvoptux"
)
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_LETTER_PATTERN = r"[^\W\d_]"
# Digits and "$" are decoded when adjacent to a letter; "@" and "!" only between two letters.
_LEETSPEAK_PATTERN = re.compile(
    rf"[013457@$!](?:(?<={_LETTER_PATTERN}[013457])[013457]*|(?<=[013457$])[013457$]{{0,3}}(?={_LETTER_PATTERN})"
    rf"|(?<={_LETTER_PATTERN}[@!])(?={_LETTER_PATTERN}))"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
# Soft hyphens, combining diacritics and zero-width characters.
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\xad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_NON_WORD_PATTERN = re.compile(r"\W+")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Common English insults. A trailing "*" matches any suffix.
_TOXIC_TERMS = (
    "asshole* bastard* bitch* bullshit cretin* dickhead* dimwit* disgusting douche* dumbass* fuck* idiot* imbecile* "
    "jackass* jerk loser* moron* pathetic scum* shithead* slut* stupid trash whore* worthless"
).split()
# Benign phrases that contain a toxic term.
_ALLOWED_PHRASES = (
    "bastard sword",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "trash bag*",
    "trash can*",
)

_STEM_LENGTHS = range(3, 10)
# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 4
# Assumed fraction of incorrect labels, and the minimum log-likelihood gain required to add a term.
_LABEL_NOISE = 0.005
_MIN_GAIN = 7.0
# Weights are scaled by this factor during selection, so that a term does not mask another it often co-occurs with.
_SHRINKAGE_FACTOR = 2 / 3


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, and allowlisted phrases in which they are ignored. A trailing "*" is a wildcard."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.5


ENGLISH_LEXICON = Lexicon(dict.fromkeys(_TOXIC_TERMS, DEFAULT_WEIGHT), _ALLOWED_PHRASES)


def normalize_text(text: str) -> str:
    """Lowercase `text`, map homoglyphs and leetspeak to Latin letters, and join its words with single spaces."""
    if _NON_LATIN_PATTERN.search(text):
        text = _INVISIBLE_CHAR_PATTERN.sub(
            "", unicodedata.normalize("NFKC", text).lower()
        ).translate(_HOMOGLYPHS)
        text = _NON_WORD_PATTERN.sub(" ", _decode_leetspeak(text))
    else:
        text = _decode_leetspeak(text.lower())
    return b" ".join(text.encode().translate(_PUNCTUATION_TO_SPACE).split()).decode()


def _decode_leetspeak(text: str) -> str:
    return _LEETSPEAK_PATTERN.sub(
        lambda match: match[0].translate(_LEETSPEAK_TABLE), text
    )


class _LexiconMatcher:
    """A single Aho-Corasick automaton over terms and allowlisted phrases. Spaces in patterns mark word boundaries."""

    def __init__(self, terms: Sequence[str], allowed_phrases: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_idx, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in allowed_phrases),
        ]:
            if normalized := normalize_text(term):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(
                    pattern, (term_idx, len(pattern), len(normalized))
                )
        self._automaton.make_automaton()

    def rates(self, text: bytes) -> dict[int, float]:
        """Return the length-normalized frequency of each matched term, keyed by term index."""
        if not len(self._automaton):
            return {}
        normalized = normalize_text(text.decode(errors="replace"))
        matches, allowed_positions = [], set()
        for end, (term_idx, pattern_length, term_length) in self._automaton.iter(
            f" {normalized} "
        ):
            span = range(end - pattern_length, end - pattern_length + term_length)
            if term_idx is None:
                allowed_positions.update(span)
            else:
                matches.append((term_idx, span))
        counts = Counter(
            term_idx
            for term_idx, span in matches
            if not allowed_positions.issuperset(span)
        )
        length_norm = (
            (normalized.count(" ") + 1 + _PADDING_WORDS) / _REFERENCE_WORD_COUNT
        ) ** _LENGTH_EXPONENT
        return {term_idx: count / length_norm for term_idx, count in counts.items()}


def toxicity(text: Column, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return the probability that a text is toxic. Null and empty texts score the same as texts with no matches."""
    matcher = _LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def score_batch(texts: list[bytes]) -> pa.Array:
        sums = [
            sum(
                weights[term_idx] * rate
                for term_idx, rate in matcher.rates(doc).items()
            )
            for doc in texts
        ]
        return pa.array(sigmoid(bias + np.array(sums, float)))

    return make_text_udf(score_batch, "double")(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a `toxicity` score to every row, including duplicates."""
    return docs.withColumn("toxicity", toxicity(docs["text"], lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    return docs.filter(toxicity(docs["text"], lexicon) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_documents: int = 10_000,
    max_candidates: int = 1_000,
) -> Lexicon:
    """Extend `base_lexicon` with words and stems that predict the labels, then refit all weights.

    Args:
        labels: `doc_id` and `label` (1 for toxic). If no labels are usable, `base_lexicon` is returned.
        max_documents: maximum size of the labelled sample.
        max_candidates: maximum number of candidate terms, which also limits how many terms are added.
    """
    sample = stage(
        sample_labelled_documents(docs, labels, max_documents), "toxicity-sample"
    )
    terms = list(
        dict.fromkeys(
            [*base_lexicon.weights, *_select_candidate_terms(sample, max_candidates)]
        )
    )
    matrix = _DocumentTermMatrix.of(
        sample, _LexiconMatcher(terms, base_lexicon.exceptions), len(terms)
    )
    if not len(matrix.toxic):
        return base_lexicon
    weights = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    eligible = np.array(
        [
            not any(_terms_overlap(term, known) for known in base_lexicon.weights)
            for term in terms
        ],
        bool,
    )
    while (
        gains := matrix.gains(base_lexicon.bias, weights * _SHRINKAGE_FACTOR) * eligible
    ).max(initial=0) >= _MIN_GAIN:
        weights[gains.argmax()] = DEFAULT_WEIGHT
        eligible &= [not _terms_overlap(term, terms[gains.argmax()]) for term in terms]
    bias, fitted = matrix.refit(base_lexicon.bias, weights)
    return replace(
        base_lexicon,
        weights={terms[i]: float(fitted[i]) for i in np.flatnonzero(weights)},
        bias=bias,
    )


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether any word matches both terms."""
    return fnmatchcase(left.rstrip("*"), right) or fnmatchcase(right.rstrip("*"), left)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label].update(
                set(normalize_text(text.decode(errors="replace")).split())
            )
        words = list(counts[0].keys() | counts[1].keys())
        clean, toxic = (
            pa.array([counter[word] for word in words], pa.int64())
            for counter in counts
        )
        yield pa.record_batch(
            [pa.array(words, pa.string()), clean, toxic], ["word", "clean", "toxic"]
        )


def _select_candidate_terms(sample: DataFrame, limit: int) -> list[str]:
    """Return the words and stems most associated with toxic texts. Each distinct word is counted once per text."""
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    word_counts = (
        sample.mapInArrow(_count_terms, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(*sums)
    )
    word_counts = stage(word_counts, "toxicity-words")
    total_clean, total_toxic = word_counts.agg(*sums).first()
    if not total_clean or not total_toxic:
        return []
    stems = ", ".join(
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    terms = word_counts.selectExpr(
        f"explode(array(word, {stems})) AS term", "clean", "toxic"
    ).dropna()
    lift = (F.col("toxic") / total_toxic) / ((F.col("clean") + 1) / total_clean)
    candidates = (
        terms.groupBy("term")
        .agg(*sums)
        .filter((F.col("toxic") > 1) & (lift >= _MIN_LIFT))
    )
    top_terms = candidates.orderBy(
        F.desc(F.col("toxic") * F.log(lift)), F.desc(F.length("term")), "term"
    ).limit(limit)
    return [row.term for row in top_terms.collect()]


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """A sparse document-term matrix of the sample, used to fit a logistic model that accounts for label noise."""

    toxic: np.ndarray
    document: np.ndarray
    term: np.ndarray
    rate: np.ndarray
    terms: int

    @classmethod
    def of(
        cls, sample: DataFrame, matcher: _LexiconMatcher, num_terms: int
    ) -> _DocumentTermMatrix:
        def compute_rates(texts: list[bytes]) -> pa.Array:
            match_type = pa.struct([("term", pa.int32()), ("rate", pa.float64())])
            return pa.array(
                [list(matcher.rates(text).items()) for text in texts],
                pa.list_(match_type),
            )

        matches_col = make_text_udf(
            compute_rates, "array<struct<term: int, rate: double>>"
        )(sample["text"])
        table = (
            sample.select("doc_id", "label", matches_col.alias("found"))
            .toArrow()
            .sort_by("doc_id")
        )
        matches = table["found"].combine_chunks()
        term, rate = (field.to_numpy() for field in matches.flatten().flatten())
        return cls(
            table["label"].to_numpy() == 1,
            matches.value_parent_indices().to_numpy(),
            term,
            rate,
            num_terms,
        )

    def margins(self, bias: float, weights: np.ndarray) -> np.ndarray:
        return bias + np.bincount(
            self.document, weights[self.term] * self.rate, len(self.toxic)
        )

    def gains(self, bias: float, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain from adding each term at the default weight with shrinkage applied."""
        before = self.margins(bias, weights)[self.document]
        is_toxic = self.toxic[self.document]
        after = before + _SHRINKAGE_FACTOR * DEFAULT_WEIGHT * self.rate
        return np.bincount(
            self.term,
            np.log(_likelihood(after, is_toxic) / _likelihood(before, is_toxic)),
            self.terms,
        )

    def refit(self, bias: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return MAP estimates of the bias and nonzero weights, using a Gaussian prior centred on the given values.

        A single term provides little evidence, so the prior penalizes a shared shift far less than individual changes.
        """
        active = np.flatnonzero(weights)
        prior = np.append(bias, weights[active])
        is_weight = np.arange(len(active) + 1) > 0
        precision = np.linalg.inv(
            np.eye(len(prior)) + DEFAULT_WEIGHT * np.outer(is_weight, is_weight)
        )

        def unpack_params(params: np.ndarray) -> tuple[float, np.ndarray]:
            return float(params[0]), np.bincount(active, params[1:], self.terms)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            margins = self.margins(*unpack_params(params))
            probs = sigmoid(margins)
            likelihood = _likelihood(margins, self.toxic)
            margin_grad = (
                np.where(self.toxic, -1, 1)
                * (1 - 2 * _LABEL_NOISE)
                * probs
                * (1 - probs)
                / likelihood
            )
            weight_grad = np.bincount(
                self.term, margin_grad[self.document] * self.rate, self.terms
            )[active]
            prior_grad = precision @ (params - prior)
            return prior_grad @ (params - prior) / 2 - np.log(
                likelihood
            ).sum(), prior_grad + np.append(margin_grad.sum(), weight_grad)

        return unpack_params(minimize(objective, prior))


def _likelihood(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    return _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * sigmoid(
        np.where(is_toxic, margins, -margins)
    )
