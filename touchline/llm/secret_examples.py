"""Synthetic labelled findings for training a secret scanner until manually reviewed findings are available.

All values are randomly generated in publicly documented formats. None is a real credential.
"""

from __future__ import annotations

import random
import string
import textwrap
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.secrets import (
    DICTIONARY,
    BENIGN_KEYWORDS,
    SECRET_KEYWORDS,
    find_candidate_spans,
)

_HEX_DIGITS = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_NEUTRAL_WORDS = sorted(DICTIONARY.difference(SECRET_KEYWORDS, BENIGN_KEYWORDS))
# Key formats of widely used services, as (prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    ("AIza", _BASE62 + "_-", 35),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("eyJ", _BASE62 + "_-", 60),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 50),
)
# PEM block labels.
_PRIVATE_PEM_LABELS = (
    "PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "RSA PRIVATE KEY",
)
_PUBLIC_PEM_LABELS = (
    "CERTIFICATE",
    "CERTIFICATE REQUEST",
    "PUBLIC KEY",
    "RSA PUBLIC KEY",
)
_CONFIG_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/secrets.toml",
    "app/settings.py",
)
_SAMPLE_PATHS = ("README.md", "docs/setup.rst", "tests/test_client.py", "poetry.lock")
_OTHER_PATHS = ("", "", "", "src/main.py", "notes.txt")


class _ExampleGenerator(random.Random):
    """Generates synthetic secrets and false positives with their surrounding context."""

    def finding(self, is_secret: bool) -> tuple[str, str, str]:
        """Generate a finding as a (prefix, value, suffix) tuple."""
        draw = self.random()
        if draw < 0.08:
            return self.pem_block(is_secret)
        if draw < 0.16:
            return self.url(is_secret)
        prefix, value = self.secret() if is_secret else self.false_alarm()
        return prefix, value, '"' if prefix.endswith('"') else ""

    def pem_block(self, is_secret: bool) -> tuple[str, str, str]:
        label = self.choice(_PRIVATE_PEM_LABELS if is_secret else _PUBLIC_PEM_LABELS)
        newline = self.choice(["\n", "\r\n", "\\n"])
        body = newline.join(textwrap.wrap(self.drawn(_BASE62 + "+/", 64, 900), 64))
        return (
            f"-----BEGIN {label}-----{newline}",
            body,
            f"{newline}-----END {label}-----",
        )

    def url(self, is_secret: bool) -> tuple[str, str, str]:
        placeholder = self.choice(
            [
                "password",
                "pass",
                "secret",
                "<password>",
                "${DB_PASSWORD}",
                "xxxxxxxx",
                "****",
            ]
        )
        password = (
            self.drawn(self.choice([_HEX_DIGITS, _BASE62, _BASE62 + "!$%*"]), 8, 32)
            if is_secret
            else placeholder
        )
        scheme = self.choice(["amqp", "https", "mongodb", "postgres", "redis"])
        return (
            f"{scheme}://{self.choice(_NEUTRAL_WORDS)}:",
            password,
            f"@{self.word(1, 2)}.example.com/{self.choice(_NEUTRAL_WORDS)}",
        )

    def secret(self) -> tuple[str, str]:
        if self.random() < 0.5:
            key_prefix, alphabet, length = self.choice(_KEY_FORMATS)
            return self.choice(
                ["", "", self.lead_in(SECRET_KEYWORDS)]
            ), key_prefix + self.drawn(alphabet, length, length)
        values = [
            self.drawn(_HEX_DIGITS, 12, 32),
            self.drawn(_HEX_DIGITS, 32, 64),
            self.drawn(_BASE62, 12, 48),
            self.drawn(_BASE62 + "+/", 24, 64),
            self.drawn(_BASE62 + "!#$%*", 10, 20),
            self.uuid(),
        ]
        return self.lead_in(SECRET_KEYWORDS), self.choice(values)

    def false_alarm(self) -> tuple[str, str]:
        draw = self.random()
        if draw < 0.25:
            value = self.choice(
                [
                    self.drawn(_HEX_DIGITS, 16, 64),
                    self.uuid(),
                    self.drawn(string.digits, 8, 24),
                ]
            )
            return self.choice(["", self.lead_in(BENIGN_KEYWORDS)]), value
        if draw < 0.3:
            return self.lead_in(BENIGN_KEYWORDS), self.drawn(_BASE62 + "+/", 20, 64)
        if draw < 0.45:
            placeholders = [
                self.identifier(),
                self.choice("xX*0") * self.randint(8, 40),
                "your_api_key_here",
            ]
            return self.lead_in(SECRET_KEYWORDS), self.choice(placeholders)
        values = [
            self.cased(self.word(7, 12)),
            self.cased(self.word(6, 8)),
            self.identifier(),
            self.address(),
        ]
        return self.choice(
            ["", "", f"{self.choice(SECRET_KEYWORDS)} ", self.lead_in(_NEUTRAL_WORDS)]
        ), self.choice(values)

    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def word(self, min_syllables: int, max_syllables: int) -> str:
        """Generate a pronounceable pseudo-word that resembles natural language."""
        syllables = range(self.randint(min_syllables, max_syllables))
        return "".join(
            self.drawn("bcdfghklmnpqrstvwxyzhnrst", 1, 3) + self.drawn("aeiou", 1, 2)
            for _ in syllables
        )

    def cased(self, word: str) -> str:
        return self.choice([word, word.capitalize(), word.upper()])

    def identifier(self) -> str:
        words = [
            *self.choices(_NEUTRAL_WORDS, k=self.randint(2, 5)),
            *self.choice([[], [], [self.drawn(string.digits, 1, 4)]]),
        ]
        return self.choice(
            [
                "".join(map(str.capitalize, words)),
                self.cased(self.choice("_-/.").join(words)),
            ]
        )

    def address(self) -> str:
        return f"{self.word(1, 3)}.{self.drawn(string.digits, 0, 3)}@{self.word(1, 2)}.example.com"

    def lead_in(self, keywords: tuple[str, ...] | list[str]) -> str:
        name = self.cased(
            self.choice(["", f"{self.choice(_NEUTRAL_WORDS)}_"]) + self.choice(keywords)
        )
        return name + self.choice(["=", " = ", ": ", '="', ' = "', '": "', " ", " is "])

    def prose(self) -> str:
        return " ".join(
            self.choice([self.word(1, 2), self.choice(_NEUTRAL_WORDS)])
            for _ in range(self.randint(0, 6))
        )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 42
) -> DataFrame:
    """Return labelled candidates from `count` synthetic passages, in the schema `SecretScanner.fit` expects."""
    generator, findings = _ExampleGenerator(seed), []
    for _ in range(count):
        is_secret = generator.random() < 0.4
        prefix, value, suffix = generator.finding(is_secret)
        before = f"{generator.prose()} {prefix}"
        text = f"{before}{value}{suffix} {generator.prose()}"
        likely_paths = _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
        path = generator.choice(
            [*likely_paths, *_CONFIG_PATHS, *_SAMPLE_PATHS, *_OTHER_PATHS * 3]
        )
        findings += [
            {
                "text": text,
                "path": path,
                "start": start,
                "length": end - start,
                "is_secret": is_secret,
            }
            for start, end in find_candidate_spans(text)
            if len(before) <= start < len(before) + len(value)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(findings))
