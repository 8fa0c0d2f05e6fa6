"""All passwords, keys and tokens in this file are synthetic test data."""

import hashlib
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroute.llm import queries
from tallyroute.llm.guess_cost import (
    SEGMENT_PENALTY,
    character_cost,
    find_min_cost_segmentation,
    find_pattern_matches,
    build_word_ranks,
)
from tallyroute.llm.secret_scan import find_secrets, find_frequent_words, scan_secrets
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_df

RANKS = build_word_ranks(["horse"])
TEXT_FRAGMENTS = [
    "toKen",
    "API_KEY",
    "ſecret",
    "AKIA",
    "ABCD2345",
    "0123456789ab",
    *":= '\"\tx😀",
]


def find_expected_spans(text: str) -> list[str]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd1987-06-21", ["word", "date"]),
        ("horse_zxcvbn", ["word", "separator", "keyboard_walk"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("mnopqrJ7x%q", ["sequence", "brute_force"]),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segmentation(value, RANKS)[1]
    ] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "Admin", "1999", "qwe", "aaa", "abc", *"x7#_İ"]),
        min_size=1,
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    matches = list(find_pattern_matches(value, RANKS))

    @cache
    def compute_min_cost(start):
        edges = [
            (end, sum(map(character_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        edges += [(match.end, match.cost) for match in matches if match.start == start]
        return min(
            (cost + SEGMENT_PENALTY + compute_min_cost(end) for end, cost in edges),
            default=-SEGMENT_PENALTY,
        )

    cost, segments = find_min_cost_segmentation(value, RANKS)
    assert cost == pytest.approx(compute_min_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_rule_based_findings_match_reference_regexes(fragments):
    text = "".join(fragments)
    spans = [
        f"{finding['kind']}:{finding['start']}:{finding['end']}"
        for finding in find_secrets(text, RANKS, 7)
    ]
    assert [
        span for span in spans if not span.startswith("credential")
    ] == find_expected_spans(text)


def test_redacts_high_entropy_values_and_keeps_guessable_values(spark):
    redactions = {
        "😀 pwd: Zq8!vT#2mL, then": "😀 pwd: [credential], then",
        "password=Zq8vT2#mL9x": "password=[assign]",
        "my passphrase is 'vq7 Lm2!x kkoT9'.": "my passphrase is '[credential]'.",
        "db://app:h7Kq!92xVb@host/x": "db://app:[credential]@host/x",
        "Authorization: Bearer hG7.kq2Vx_9LmT": "Authorization: Bearer [credential]",
        LONG_TEXT + " AKIA" + "Q7" * 8: LONG_TEXT + " [access]",
        "ab12" * 5000: "[hex]",
    }
    benign_texts = [
        "pwd=changeme",
        "pwd: xxxxxxxxxxxxxx",
        "pwd = qwerty2024",
        "pwd=${DB_PWD_9X}",
    ]
    benign_texts.append("the password is obligatory.")
    rows = [
        *enumerate([*redactions, *benign_texts, "obligatory " * 3]),
        *EDGE_CASE_ROWS,
    ]
    docs = make_df(spark, rows)
    results = scan_secrets(docs, find_frequent_words(docs)).collect()
    assert Counter(
        (row.doc_id, row.redacted, bool(row.findings)) for row in results
    ) == Counter(
        (doc_id, redactions.get(text, text or ""), text in redactions)
        for doc_id, text in rows
    )


def test_assignment_span_covers_full_match(spark, tmp_path):
    expected = {
        "😀 Token = 'aaaaaa' token=aaaaa": "assign:2:17",
        "secret: " + "ab" * 12: "assign:0:32,hex:8:32",
        "AKIA" + "Q7" * 8 + "TOKEN=aaaaaa": "access:0:25,assign:20:32",
    }
    make_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected.values()
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert scan_secrets(docs, find_frequent_words(docs)).collect() == []


def test_query_reports_rule_based_spans(spark, sample):
    spans_by_doc = {
        doc_id: find_expected_spans(text)
        for doc_id, text in fetch_sql_rows(sample, "SELECT doc_id, text FROM documents")
    }
    rows = queries.secret_spans(spark, sample).collect()
    assert len(rows) == len(spans_by_doc) and any(spans_by_doc.values())
    for row in rows:
        expected = spans_by_doc[row.doc_id]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
