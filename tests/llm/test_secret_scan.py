"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

from facetrank.llm import jobs
from facetrank.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    to_multiset,
    make_df,
    edge_case_documents,
    random_text,
    uses_python_workers,
    sample,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "Made0Up/For+TheTest1" * 2
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_high_confidence_spans(text):
    spans = [
        (*match.span(), 0, "assign")
        for match in ASSIGNMENT_PATTERN.finditer(text or "")
        if len(match[2]) >= 6
    ]
    for priority, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (*match.span(), priority, kind)
            for match in re.finditer(pattern, text or "")
            if len(match[0]) >= min_length
        ]
    return [
        (kind, start, end)
        for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


def test_high_confidence_findings_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "\n\n",
        "😀é",
        "abc",
        "abcdef12" * 3,
        "f",
        FAKE_ACCESS_KEY,
        "AKIA",
        "user=x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for doc_id in range(400)
    ]
    rows += [
        *edge_case_documents(),
        (1, "token:token:abcdefg"),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
        (2, f"é token=abcdef {random_text(1, 9)} " * 3000),
    ]
    results = find_secrets(make_df(spark, rows)).collect()
    spans = to_multiset(
        (
            row.doc_id,
            [
                (secret.kind, secret.start, secret.end)
                for secret in row.secrets
                if secret.strong
            ],
        )
        for row in results
    )
    assert spans == to_multiset(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )


def test_low_confidence_candidates_require_nearby_related_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user=ann at https://db.example.org": [],
        f"pwd=abc {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        "user=ann\n[other]\npwd=abc": [],
        "host=db.example.org;user=ann;pwd=abc": ["endpoint", "login", "weak_assign"],
        "see postgres://ann:abc@192.0.2.1/db": ["endpoint", "url_login"],
    }
    results = find_secrets(make_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [secret.kind for secret in row.secrets] for row in results
    } == cases


def test_redaction_replaces_overlapping_findings_once(spark):
    docs = make_df(
        spark,
        [
            *edge_case_documents(),
            (1, f'😀 token = "{"ab12" * 8}" é\n\n{FAKE_ACCESS_KEY}'),
            (2, f"{FAKE_ACCESS_KEY} end"),
        ],
    )
    redacted = redact_secrets(docs, placeholder="#")
    assert redacted.columns == docs.columns and not uses_python_workers(redacted)
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        [*edge_case_documents(), (1, '😀 #" é\n\n#'), (2, "# end")]
    )


def test_empty_table(spark):
    assert find_secrets(make_df(spark, [])).isEmpty()


def test_job_counts_and_hashes_high_confidence_findings(spark, test_data):
    def build_expected_row(doc_id, text):
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest(),
        )

    result = jobs.secret_spans(spark, str(test_data / "sf0.01")).drop(
        "spans", "n_linked"
    )
    assert to_multiset(result) == to_multiset(
        build_expected_row(*row)
        for row in sample(test_data, "documents", "doc_id", "text")
    )
