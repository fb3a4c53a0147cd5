"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import base64
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, load_sample_documents, table
from touchline.llm import queries
from touchline.llm.secret_examples import generate_synthetic_findings
from touchline.llm.secrets import SecretScanner

HEX_TOKEN = "9f3a6c1e07b4d85290ac7e31f6b8d40c5a2e7913"
CLOUD_KEY = "AKIA" + "Q7M2XK4PZ5RD3WNB"
FINDINGS_SCHEMA = "text string, path string, start int, length int, is_secret boolean"


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_masks_secrets_and_preserves_non_secrets(spark, scanner):
    filler = "déjà vu 😀 " * 30_000
    secret_cases = {
        f'Où est token = "{HEX_TOKEN}" et {CLOUD_KEY}.': 'Où est token = "[SECRET]" et [SECRET].',
        f"password={HEX_TOKEN[:18]} opens it": "password=[SECRET] opens it",
        f"api_key={CLOUD_KEY}.{HEX_TOKEN}": "api_key=[SECRET]",
        f"{filler}{CLOUD_KEY} end": f"{filler}[SECRET] end",
    }
    non_secrets = [
        f"fixed in commit {HEX_TOKEN} today",
        "password = your_password_here",
        "call getApplicationSessionManager on 4111111111111111",
        "Donaudampfschifffahrtsgesellschaft UNVERHAELTNISMAESSIGKEITEN!!",
        "",
        None,
    ]
    cases = [*secret_cases.items(), *zip(non_secrets, non_secrets)] * 2
    docs = table(
        spark, [(None if n % 3 else 1, text) for n, (text, _) in enumerate(cases)]
    )
    redacted_df = scanner.redact(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("text")) == to_multiset(
        (expected,) for _, expected in cases
    )


def test_fully_masks_private_keys_and_url_passwords(spark, scanner):
    def make_pem_block(label, body):
        return (
            f"See:\n-----BEGIN {label}-----\n{body}\n-----END {label}-----\nfor more."
        )

    pem_body = base64.encodebytes(random.Random(1).randbytes(1_200)).decode().strip()
    private_key = make_pem_block("RSA PRIVATE KEY", pem_body)
    masked_key = make_pem_block("RSA PRIVATE KEY", "[SECRET]")
    cases = {
        private_key: masked_key,
        private_key.replace("\n", "\\n"): masked_key.replace("\n", "\\n"),
        f"-----BEGIN PRIVATE KEY-----\n{pem_body[:200]} and so on": "-----BEGIN PRIVATE KEY-----\n[SECRET] and so on",
        "mysql://app:q7Zr2LxV9w@db.example.com:3306/shop": "mysql://app:[SECRET]@db.example.com:3306/shop",
    }
    non_secrets = [
        make_pem_block("CERTIFICATE", pem_body),
        make_pem_block("PUBLIC KEY", pem_body),
        "mysql://user:password@localhost:3306/shop",
    ]
    cases |= zip(non_secrets, non_secrets)
    redacted_df = scanner.redact(table(spark, list(enumerate(cases))))
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_masks_thousands_of_secrets_in_one_document(spark, scanner):
    redacted_df = scanner.redact(
        table(spark, [(1, f'é token = "{HEX_TOKEN}"\n' * 10_000)])
    )
    assert redacted_df.first().text == 'é token = "[SECRET]"\n' * 10_000


def test_classifier_is_accurate_on_held_out_findings(spark, scanner):
    findings_df = generate_synthetic_findings(spark, 1_000, seed=7).withColumn(
        "doc_id", F.xxhash64("text")
    )
    predictions_df = scanner.scan(
        findings_df.select("doc_id", "text", "path").distinct(), "path"
    )
    joined_df = predictions_df.join(
        findings_df.withColumnRenamed("is_secret", "truth"),
        ["doc_id", "start", "length"],
    )
    confusion = to_multiset(joined_df.select("truth", "is_secret"))
    assert (
        confusion[True, False] < 0.03 * confusion[True, True]
        and confusion[False, True] < 0.03 * confusion[False, False]
    )


def test_scanner_learns_safe_paths_from_reviewed_findings(spark):
    line = f"token={HEX_TOKEN}"
    reviewed_rows = [
        (line, ".env", 6, 40, True),
        (line, "tests/fixture.py", 6, 40, False),
    ] * 20
    invalid_rows = [
        (None, None, 0, 1, True),
        (line, None, 40, 40, True),
        (line, None, 6, 40, None),
    ]
    custom_scanner = SecretScanner.fit(
        spark.createDataFrame(reviewed_rows + invalid_rows, FINDINGS_SCHEMA)
    )
    docs = table(
        spark,
        [(1, line, "prod/.env"), (2, line, "tests/data.py")],
        "doc_id long, text string, file string",
    )
    assert to_multiset(
        custom_scanner.scan(docs, "file").select("doc_id", "is_secret")
    ) == to_multiset([(1, True), (2, False)])


def test_empty_tables(spark, scanner):
    assert scanner.redact(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(spark.createDataFrame([], FINDINGS_SCHEMA))


def test_query_detects_token_assignments_and_ignores_words_and_numbers(
    spark, data_root
):
    texts = dict(load_sample_documents(data_root / "sf0.01"))
    findings = (
        queries.secret_findings(spark, str(data_root / "sf0.01"))
        .filter("is_secret")
        .collect()
    )
    values = [texts[row.doc_id][row.start : row.start + row.length] for row in findings]
    assert len(values) >= sum(text.count('token = "') for text in texts.values()) > 0
    assert not any(value.isalpha() or value.isdigit() for value in values)
