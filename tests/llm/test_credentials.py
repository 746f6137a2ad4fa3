"""Tests for secret detection. All credentials and hosts are fake."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_DOCS, documents, stored, add_conflicting_columns
from tests.support import get_executed_plan
from tillcast.llm import queries
from tillcast.llm.credentials import find_secrets

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp/Key+0" * 3 + "Zz19"
STRONG_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def find_strong_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_strong_spans_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "token=",
        "API_KEY' : \"",
        "secret",
        "paſſword=",
        "=",
        " ",
        "\n\n",
        "😀é",
    ]
    fragments += ["AKIA", "ABCD2345", "deadbeef", "0123"]
    random_texts = [
        (100 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *random_texts,
        *random_texts[:5],
        (None, FAKE_ACCESS_KEY),
        (100, f"😀 {'0123456789abcdef ' * 5_000}"),
    ]
    actual = find_secrets(add_conflicting_columns(documents(spark, rows))).collect()
    assert len(actual) == len(rows) and {(row.start, row["a.b"]) for row in actual} == {
        ("mine", "mine")
    }
    for row in actual:
        strong_spans = [
            span for span in row.secrets if span.kind in ("assign", "access", "hex")
        ]
        assert [
            (span.kind, span.start, span.end) for span in strong_spans
        ] == find_strong_spans(row.text)
        matches = {(span.kind, span.match_start, span.end) for span in strong_spans}
        assert matches == set(find_strong_spans(row.text, whole_matches=True))


def test_weak_spans_are_reported_only_near_a_complementary_span(spark):
    cases = {
        "user=alice": [],
        "password=hunter2": [],
        FAKE_SECRET_KEY: [],
        "user=alice host=db.example.org": [],
        f"password=hunter2 {FAKE_SECRET_KEY}": [],
        "user=alice\n \npassword=hunter2": [],
        "user=alice\n[other]\npassword=hunter2": [],
        "user=alice" + " " * 192 + "password=hunter2": [],
        "user=alice"
        + " " * 191
        + "password=hunter2": [("user", "alice"), ("short_secret", "hunter2")],
        "user=0123456789abcdef": [("hex", "0123456789abcdef")],
        f"😀 {FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque_key", FAKE_SECRET_KEY),
        ],
        "token: abcd see https://api.example.org/v1": [
            ("short_secret", "abcd"),
            ("url_host", "api.example.org"),
        ],
        "postgres://bob:pw!@db.example.org:5432/shop": [
            ("url_user", "bob"),
            ("url_password", "pw!"),
            ("url_host", "db.example.org:5432"),
        ],
    }
    actual = find_secrets(documents(spark, list(cases))).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in actual
    } == cases


def test_nearest_partner_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        f" {FAKE_ACCESS_KEY} ",
        f" {'a1' * 8} ",
        f" {'b2' * 90} ",
        "x" * 7,
        "y" * 30,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(20)]
    for row in find_secrets(documents(spark, texts), reach=40).collect():
        for span in row.secrets:
            candidates = [other for other in row.secrets if other.role != span.role]
            gap, start = min(
                (max(other.start - span.end, span.start - other.end), other.start)
                for other in candidates
            )
            assert span.partner == (start if gap <= 40 else None)


def test_secret_scan_counts_and_hashes_strong_spans(spark, corpus):
    scan_df = queries.secret_scan(spark, corpus)
    spans = {
        row["doc_id"]: find_strong_spans(row["text"], whole_matches=True)
        for row in stored(corpus)
    }
    rows = scan_df.collect()
    assert (
        len(rows) == len(spans)
        and any(spans.values())
        and "Python" not in get_executed_plan(scan_df)
    )
    for row in rows:
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in spans[row.doc_id]
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans[row.doc_id])
            for kind, *_ in STRONG_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
