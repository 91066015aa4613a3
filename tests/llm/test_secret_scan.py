"""Tests for secret scanning. All keys, passwords and digests are fake."""

import hashlib
import random
import string

from tagtide.llm import queries, secret_scan
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import collect_sorted

RANDOM_KEY = "q7ZxK2vB9mWt4LpR8sYc1NdG"


def scan_texts(
    spark, texts: list[str], **options: object
) -> list[list[tuple[str, str]]]:
    scanned_df = secret_scan.find_secrets(
        create_documents_df(spark, enumerate(texts)), **options
    )
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in collect_sorted(scanned_df, "doc_id", "secrets")
    ]


def test_detects_known_secret_patterns(spark):
    cases = {
        "😀 \"API_Key\" : 'hunter2'": [("assign", "hunter2")],
        "password=short": [],
        "token=token = swallowed": [],
        "toKen=not-ascii": [],
        "secret\t=tabulated": [],
        "AKIA" + "A" * 15: [],
        "see AKIA" + "A" * 16: [("access", "AKIA" + "A" * 16)],
        "ab" * 11 + "c": [],
        "X " + "ab" * 12: [("hex", "ab" * 12)],
        "passwd=" + "0f" * 12: [("assign", "0f" * 12), ("hex", "0f" * 12)],
        f"{LONG_TEXT} apikey:at-the-end": [("assign", "at-the-end")],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_detects_random_strings_by_token_efficiency(spark):
    rng, digits = random.Random(1), string.digits
    alphabets = [string.ascii_letters + digits + extra for extra in ("", "+/", "-_")]
    alphabets += string.ascii_lowercase + digits, string.ascii_uppercase + digits
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(24, 60)))
        for alphabet in 60 * alphabets
    ]
    findings = scan_texts(spark, [f"use {key}, please" for key in keys])
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, findings)
    ) >= 0.98 * len(keys)
    assert scan_texts(spark, [RANDOM_KEY], max_chars_per_token=1.0) == [[]]


def test_detects_key_after_readable_prefix_and_in_cjk_text(spark):
    prefixed_key = f"production_service_account_{RANDOM_KEY}"
    path = f"/services/incoming/{RANDOM_KEY}"
    findings = scan_texts(
        spark, [prefixed_key, path, f"密钥是{RANDOM_KEY}请保存", f"ü{RANDOM_KEY}"]
    )
    assert findings == [
        [("random", prefixed_key)],
        [("random", path)],
        [("random", RANDOM_KEY)],
        [],
    ]


def test_detects_most_single_case_random_strings(spark):
    rng = random.Random(2)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase]
    findings = scan_texts(
        spark, ["".join(rng.choices(alphabet, k=32)) for alphabet in 100 * alphabets]
    )
    assert sum(map(bool, findings)) >= 0.85 * len(findings)


def test_does_not_flag_words_names_digests_or_identifiers(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft Zschqpfstchzschqpfstchz",
        "parseHttp2RequestHeadersFromStream MAX_RETRY_COUNT_PER_HOST_V2",
        "/usr/local/lib/python3/site-packages 2024-01-15-release-notes",
        "3f2b8c1e-9d4a-4b7e-a1c6-5e8f0d2b7a94 request-3F2B8C1E-9D4A-4B7E-A1C6-5E8F0D2B7A94",
        hashlib.sha256(b"made up").hexdigest().upper(),
        "01HZX5K8Q2M7V9R4T6W3N1B0CD",
        "2024-01-15T10-30-00Z-backup 20240115T103000Z-20240116T103000Z",
        "i18n/l10n/a11y/k8s/e2e arm64-v8a/armeabi-v7a/x86_64",
        "ACGTTGCAACGTAGCTAGCTAGGATCGA LENTOKONESUIHKUTURBIINIMOOTTORI",
        f"sha512-{RANDOM_KEY}== etag: {RANDOM_KEY} data:image/png;base64,{RANDOM_KEY}",
    ]
    assert scan_texts(spark, benign_texts) == [[]] * len(benign_texts)


def test_redaction_removes_secrets_and_preserves_edge_case_documents(
    spark, no_documents
):
    secret_doc = (9, f"{RANDOM_KEY} é token = '{'0f' * 20}xyz' end")
    expected_doc = (9, "[REDACTED] é token = '[REDACTED]' end")
    redacted_df = secret_scan.redact_secrets(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, secret_doc])
    )
    assert collect_sorted(redacted_df) == collect_sorted(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, expected_doc])
    )
    assert not any(
        row.secrets for row in secret_scan.find_secrets(redacted_df).collect()
    )
    assert secret_scan.find_secrets(no_documents).collect() == []


def test_report_counts_and_hashes_only_known_patterns(spark, tmp_path):
    rows = [(1, f"é token={'ab' * 12} {RANDOM_KEY}"), (2, None)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:2:32,hex:8:32"
    assert collect_sorted(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:33:57",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_report_assignment_spans_cover_name_and_value(spark, tmp_path):
    # These credentials are fake.
    cases = {
        "😀 \"API_Key\" : 'hunter2'": (1, 0, 0, "assign:3:22"),
        f"db_secret=AKIA{'A' * 16}": (1, 1, 0, "assign:3:30,access:10:30"),
        f"{'0f' * 12} passwd:sixsix token=seven77": (
            2,
            0,
            1,
            "hex:0:24,assign:25:38,assign:39:52",
        ),
        "password = 'short'": (0, 0, 0, ""),
    }
    create_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(queries.secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
