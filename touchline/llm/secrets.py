"""Credential scanning for text, with a random forest to filter out false positives.

Candidates are long runs of key characters, values after `=` or `:`, passwords in URLs and the bodies
of PEM blocks. Most are benign: digests, identifiers, long words, numbers, certificates. The model
classifies each candidate by its length, character transitions, dictionary coverage, document path
and surrounding words.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    slice_batches,
    stage,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)

SECRET_THRESHOLD = 0.5
MASK = "[SECRET]"
# Words commonly used in identifiers and placeholders.
DICTIONARY = frozenset(
    "access account admin api application auth base build cache change class client code config connection content "
    "create data default development dummy environment error event example factory file get handler here host index "
    "insert key list local main manager message model name number object order password path placeholder private "
    "production project provider public read replace request response sample secret server service session setting "
    "source store string system table test the this token type update user value variable version view write "
    "your".split()
)
# Keywords that indicate a credential, and keywords that indicate a benign but random-looking value.
SECRET_KEYWORDS = (
    "apikey",
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
BENIGN_KEYWORDS = tuple(
    "build certificate checksum commit digest etag hash id integrity md public sha uuid".split()
)
# Key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER_TABLE = bytes(
    ord("k") if chr(byte) in _KEY_CHARACTERS else ord(" ") for byte in range(256)
)
_KEY_RUN_PATTERN = re.compile(b"k" * 16 + b"+")
# Skip the colons after a URL's scheme and host, which are not assignments.
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:](?!//|(?<=:)\d{1,5}/) ?["']?([^\s"'`,;=:<>()\[\]{}]{8,})"""
)
_ASSIGNMENT_PATTERN = re.compile(r"""[=:] ?["']?$""")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*:([^\s/@]+)@")
_URL_USER_PATTERN = re.compile(r"://[^\s:/@]*:$")
# A PEM block may use escaped newlines, as in a JSON string, and may be truncated.
_PEM_BODY_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]+-----{gap}((?:{digit}{{16,}}+{gap})*(?:{digit}{{16,}}|{digit}++(?={gap}-----END)))".format(
        gap=r"(?:\s|\\[nr])++", digit="[A-Za-z0-9+/=]"
    )
)
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONFIG_PATH_PATTERN = re.compile(
    r"\.(env|ini|pem|properties|tfvars|toml|ya?ml)\b|config|credential|secret|setting",
    re.I,
)
_SAMPLE_PATH_PATTERN = re.compile(
    r"\.(lock|md|rst|sum)\b|docs?/|example|fixture|sample|test", re.I
)
_CONTEXT_CHARACTERS = 48
_MAX_WORD_LENGTH = 16


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) character offsets of every candidate credential in `text`.

    Spans may overlap, but a PEM body or URL password always yields a single span.
    """
    spans = set()

    def record_and_mask(match: re.Match) -> str:
        spans.add(match.span(1))
        return " " * len(match[0])

    remaining = _URL_PASSWORD_PATTERN.sub(
        record_and_mask, _PEM_BODY_PATTERN.sub(record_and_mask, text)
    )
    spans.update(
        match.span()
        for match in _KEY_RUN_PATTERN.finditer(
            remaining.encode("ascii", "replace").translate(_KEY_CHARACTER_TABLE)
        )
    )
    spans.update(match.span(1) for match in _ASSIGNED_VALUE_PATTERN.finditer(remaining))
    return sorted(spans)


def _classify_character(character: str) -> str:
    return (
        "0"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.isalpha() else "_"
    )


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of `value` covered by dictionary words, using greedy left-to-right longest matching."""
    position = covered = 0
    while position < len(value):
        substrings = (
            value[position : position + length]
            for length in range(_MAX_WORD_LENGTH, 2, -1)
        )
        length = next(
            (len(substring) for substring in substrings if substring in dictionary), 0
        )
        position, covered = position + max(length, 1), covered + length
    return covered / len(value)


def _keyword_proximity(words: list[str], keywords: Collection[str]) -> float:
    """Return the reciprocal rank of the first keyword among the first four `words`, or 0 if there is none."""
    return next(
        (
            1 / rank
            for rank, word in enumerate(words[:4], 1)
            if word.lower() in keywords
        ),
        0.0,
    )


def extract_candidate_features(
    text: str, start: int, end: int, path: str, dictionary: Collection[str]
) -> dict[str, float]:
    """Return the features of one candidate, keyed by name."""
    value = text[start:end]
    lowercased = text[start:end].lower()
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    words_before = _SUBWORD_PATTERN.findall(before)[::-1]
    words_after = _SUBWORD_PATTERN.findall(after)
    char_classes = [_classify_character(character) for character in value]
    counts = {
        "digits": char_classes.count("0"),
        "capitals": char_classes.count("A"),
        "signs": char_classes.count("_"),
        "hexadecimal": sum(character in string.hexdigits for character in value),
        "vowels": sum(character in "aeiou" for character in lowercased),
        "entropy": sum(
            count * math.log2(len(value) / count) for count in Counter(value).values()
        ),
        "kind_transitions": sum(prev != curr for prev, curr in pairwise(char_classes)),
        "vowel_transitions": sum(
            (prev in "aeiou") != (curr in "aeiou")
            for prev, curr in pairwise(lowercased)
        ),
        "flat_transitions": sum(
            0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value)
        ),
    }
    return {
        "length": float(len(value)),
        **{name: count / len(value) for name, count in counts.items()},
        "dictionary_coverage": _dictionary_coverage(lowercased, dictionary),
        "key_prefix": float(value.startswith(KEY_PREFIXES)),
        "settings_path": float(bool(_CONFIG_PATH_PATTERN.search(path))),
        "sample_path": float(bool(_SAMPLE_PATH_PATTERN.search(path))),
        "assigned": float(bool(_ASSIGNMENT_PATTERN.search(before))),
        "in_url": float(
            bool(_URL_USER_PATTERN.search(before)) and after.startswith("@")
        ),
        "called_private": _keyword_proximity(words_before, ["private"]),
        "secret_cue_before": _keyword_proximity(words_before, SECRET_KEYWORDS),
        "secret_cue_after": _keyword_proximity(words_after, SECRET_KEYWORDS),
        "harmless_cue_before": _keyword_proximity(words_before, BENIGN_KEYWORDS),
    }


def _mask_spans(text: str, spans: Iterable[Sequence[int]], mask: str) -> str:
    """Replace each group of overlapping spans in `text` with one `mask`. Expects sorted (start, end) pairs."""
    unmasked_parts, position = [], 0
    for start, end in spans:
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])


def _path_or_empty(df: DataFrame, column: str | None) -> Column:
    return F.coalesce(df[column], F.lit("")) if column else F.lit("")


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Collection[str] = DICTIONARY,
        max_findings: int = 50_000,
        num_trees: int = 30,
        seed: int = 42,
    ) -> SecretScanner:
        """Train on reviewed `findings` with columns `text`, `path`, `start` (0-based), `length` and `is_secret`.

        At most `max_findings` are used, sampled by hash. Findings with a null label or an out-of-bounds
        span are dropped. Raises ValueError unless the remaining findings include both classes.
        """
        dictionary = frozenset(word.lower() for word in dictionary)

        def extract_features(texts: list[bytes], *columns: pa.Array) -> pa.Array:
            feature_rows = [
                list(
                    extract_candidate_features(
                        text.decode(errors="replace"),
                        start,
                        start + length,
                        path,
                        dictionary,
                    ).values()
                )
                for text, start, length, path in zip(
                    texts, *(column.to_pylist() for column in columns)
                )
            ]
            return pa.array(feature_rows, pa.list_(pa.float64()))

        valid_findings = findings.filter(
            "is_secret IS NOT NULL AND start >= 0 AND length > 0 AND start + length <= len(text)"
        )
        features = make_text_udf(extract_features, "array<double>")(
            valid_findings["text"],
            "start",
            "length",
            _path_or_empty(valid_findings, "path"),
        )
        examples = valid_findings.select(
            features.alias("features"), F.col("is_secret").cast("double").alias("label")
        )
        examples = stage(
            examples.orderBy(F.xxhash64("features", "label")).limit(max_findings),
            "findings",
        )
        if not examples.selectExpr("min(label) < max(label)").first()[0]:
            raise ValueError("the findings must hold both secrets and false alarms")
        classifier = RandomForestClassifier(numTrees=num_trees, maxDepth=10, seed=seed)
        return cls(
            classifier.fit(
                examples.withColumn("features", array_to_vector("features"))
            ),
            dictionary,
        )

    def scan(
        self,
        docs: DataFrame,
        path_column: str | None = None,
        threshold: float = SECRET_THRESHOLD,
    ) -> DataFrame:
        """Return one row per candidate: `doc_id`, `start` (0-based), `length`, `score` and `is_secret`.

        The matched values are not returned. Null or empty text has no candidates, a null path is
        treated as empty, and duplicate rows produce duplicate candidates.
        """
        scored = self._scored(docs, path_column).drop(*DOCUMENT_KEY)
        return scored.withColumn("is_secret", F.col("score") >= threshold)

    def redact(
        self,
        docs: DataFrame,
        path_column: str | None = None,
        threshold: float = SECRET_THRESHOLD,
        mask: str = MASK,
    ) -> DataFrame:
        """Return all rows of `docs` with each secret in `text` replaced by `mask`. Null text stays null."""
        secrets = stage(self._scored(docs, path_column), "candidates").filter(
            F.col("score") >= threshold
        )
        spans = F.expr("sort_array(collect_set(array(start, start + length))) AS spans")
        secret_spans = stage(secrets.groupBy(*DOCUMENT_KEY).agg(spans), "secrets")

        def redact_batch(texts: list[bytes], spans: pa.ListArray) -> pa.Array:
            pairs = zip(texts, spans.to_pylist())
            return pa.array(
                [
                    doc_spans
                    and _mask_spans(text.decode(errors="replace"), doc_spans, mask)
                    for text, doc_spans in pairs
                ],
                "str",
            )

        # Only send text that contains a secret to the Python UDF.
        redacted = make_text_udf(redact_batch, "string")(
            F.when(secret_spans["spans"].isNotNull(), docs["text"]),
            secret_spans["spans"],
        )
        text = F.coalesce(redacted, docs["text"]).alias("text")
        return with_struct_fields(
            docs, join_documents(docs, secret_spans), F.struct(text)
        )

    def _scored(self, docs: DataFrame, path_column: str | None) -> DataFrame:
        dictionary = self.dictionary
        key_columns = ["doc_id", *DOCUMENT_KEY]

        def extract_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                texts = (
                    text.decode(errors="replace") for text in batch["text"].to_pylist()
                )
                records = [
                    (
                        row_idx,
                        start,
                        end - start,
                        list(
                            extract_candidate_features(
                                text, start, end, path, dictionary
                            ).values()
                        ),
                    )
                    for row_idx, (text, path) in enumerate(
                        zip(texts, batch["path"].to_pylist())
                    )
                    for start, end in find_candidate_spans(text)
                ]
                if records:
                    row_indices, starts, lengths, features = map(
                        pa.array, zip(*records)
                    )
                    columns = [
                        *batch.select(key_columns).take(row_indices).columns,
                        starts.cast("int32"),
                        lengths.cast("int32"),
                    ]
                    yield pa.record_batch(
                        [*columns, features],
                        [*key_columns, "start", "length", "features"],
                    )

        texts = docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            *document_key(docs),
            text_bytes(docs["text"]).alias("text"),
            _path_or_empty(docs, path_column).alias("path"),
        )
        schema = "doc_id long, doc long, variant long, start int, length int, features array<double>"
        candidates = texts.mapInArrow(extract_candidates, schema).withColumn(
            "features", array_to_vector("features")
        )
        predictions = self.forest.transform(candidates)
        return predictions.select(
            *key_columns,
            "start",
            "length",
            vector_to_array("probability")[1].alias("score"),
        )
