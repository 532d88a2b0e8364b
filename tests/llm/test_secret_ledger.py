import base64
import random
import time

import pytest

from hexloom.llm.secret_ledger import RULES, BlobLedger, SecretRule
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, table, with_conflicting_columns

HISTORY_SCHEMA = "path string, version bigint, text string"

# All credentials in this file are fake.
HEX_SECRET = "0123456789abcdef" * 2
DETECTION_CASES = {
    f"😀 Api_Key\" : '{HEX_SECRET}'": [
        ("assign", f"Api_Key\" : '{HEX_SECRET}"),
        ("hex", HEX_SECRET),
    ],
    "secret=short TOKEN=longenough": [("assign", "TOKEN=longenough")],
    "token=token: longenough": [],
    "to\u212aen=longenough": [],
    f"AKIA{'X' * 12} AKIA{'X' * 11} {HEX_SECRET[1:]}": [("access", f"AKIA{'X' * 12}")],
    "db://admin:hunter2@host.test": [("url_password", "://admin:hunter2@")],
    "a -----BEGIN RSA PRIVATE KEY-----": [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----")
    ],
    "word " * 100_000 + HEX_SECRET: [("hex", HEX_SECRET)],
}


def extract_secrets(row) -> list[tuple]:
    return [
        (finding.kind, row.text[finding.start : finding.end])
        for finding in row.findings
    ]


def test_findings_propagate_to_all_rows_with_same_content(spark, tmp_path, configure):
    configure({"spark.hexloom.broadcastBytes": "0", "spark.hexloom.hotKeyRows": "1"})
    rows = [
        (path, 1, text) for text in DETECTION_CASES for path in ("a", "a", None)
    ] + [("odd", *row) for row in make_edge_case_documents()]
    actual = (
        BlobLedger(spark, str(tmp_path))
        .find_secrets(with_conflicting_columns(table(spark, rows, HISTORY_SCHEMA)))
        .collect()
    )
    assert_same_rows([row[:3] for row in actual], rows)
    assert all(
        extract_secrets(row) == DETECTION_CASES.get(row.text, [])
        and row.blob == "extra"
        for row in actual
    )


def test_update_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    rows = [
        ("app.ini", 1, f"key {HEX_SECRET}"),
        ("app.ini", 2, "key pin-1234"),
        ("copy.ini", 1, f"key {HEX_SECRET}"),
    ]
    ledger = BlobLedger(spark, str(tmp_path))
    assert ledger.update(table(spark, rows, HISTORY_SCHEMA)) == 2 * len(RULES)
    history_df = table(
        spark,
        [*rows, ("moved.ini", 3, f"key {HEX_SECRET}"), ("new.ini", 3, "nothing")],
        HISTORY_SCHEMA,
    )
    assert ledger.update(history_df) == len(RULES)
    assert ledger.update(history_df) == 0

    updated_rules = [
        RULES[0],
        SecretRule("hex", "[0-9a-f]{40,}"),
        SecretRule("pin", r"pin-\d+"),
    ]
    updated_ledger = BlobLedger(spark, str(tmp_path), updated_rules)
    assert updated_ledger.update(history_df) == 3 * 2
    assert [
        row[:2]
        for row in updated_ledger.find_secrets(history_df).collect()
        if row.findings
    ] == [("app.ini", 2)]
    leaks_df = (
        ledger.find_secrets(history_df)
        .where("size(findings) > 0")
        .select("path", "version")
    )
    assert_same_rows(leaks_df, [("app.ini", 1), ("copy.ini", 1), ("moved.ini", 3)])
    assert ledger.entries().count() == 6


def test_redaction_preserves_schema_and_non_secret_text(spark, tmp_path):
    documents_df = with_conflicting_columns(
        table(
            spark,
            [
                *make_edge_case_documents(),
                (1, f"é token = {HEX_SECRET} and {HEX_SECRET}."),
            ],
        )
    )
    redacted_df = BlobLedger(spark, str(tmp_path)).redact_secrets(
        documents_df, place=["doc_id"]
    )
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [
        *make_edge_case_documents(),
        (1, "é [REDACTED ASSIGN] and [REDACTED HEX]."),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_empty_history_returns_no_rows(spark, tmp_path):
    assert (
        BlobLedger(spark, str(tmp_path))
        .find_secrets(table(spark, [], HISTORY_SCHEMA))
        .isEmpty()
    )


def test_fully_redacts_private_keys_and_long_jwts(spark, tmp_path):
    # The key and the token are fake.
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    body = base64.encodebytes(random.Random(0).randbytes(400)).decode()
    plain_key = f"{header}\n{body}{footer}"
    encrypted_key = f"{header}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}{footer}"
    keys = [plain_key, encrypted_key, plain_key[:190], encrypted_key[:300]]
    keys += [
        key.replace("\n", line_break)
        for key in keys
        for line_break in ("\\n", "\r\n", '" +\n  "', "\n# ", "\n-")
    ]
    secrets = dict.fromkeys(keys, "PRIVATE_KEY") | {
        f"eyJ{'a' * 2000}.eyJ{'b' * 20}.{'c-' * 20}c": "WEB_TOKEN"
    }
    documents_df = table(
        spark,
        [(doc_id, f"before {secret}; after") for doc_id, secret in enumerate(secrets)],
    )
    redacted_df = BlobLedger(spark, str(tmp_path)).redact_secrets(
        documents_df, place=["doc_id"]
    )
    assert_same_rows(
        redacted_df,
        enumerate(f"before [REDACTED {kind}]; after" for kind in secrets.values()),
    )


@pytest.mark.parametrize(
    "filler", ["eyJaaaaaaaa-", "-----BEGIN PRIVATE KEY----- a b", "-", "\\", "A", "+ "]
)
def test_rules_avoid_quadratic_runtime_on_adversarial_input(filler):
    text = "-----BEGIN PRIVATE KEY-----" + filler * (500_000 // len(filler))
    start_time = time.process_time()
    assert any([list(rule.find(text)) for rule in RULES])
    assert time.process_time() - start_time < 5
