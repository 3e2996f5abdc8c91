"""Tests for secret scanning. Every key, password and digest in this file is fake test data."""

import hashlib
import re
import string
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakebook.llm.queries import RANK_FILE, secret_spans
from stakebook.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from stakebook.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    SYLLABLES,
    generate_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

SCANNER = SecretScanner(vocabulary_path(RANK_FILE))
SAMPLE_SECRET = "xK9fQ2mZ7vLp4RtY8wBn3HcJ"
FRAGMENTS = (
    "password PassWd secret toKen to\u212aen api_key apikey AKIA 😀 = : ' \" .".split()
)
FRAGMENTS += [" ", "\n", "0123456789abcdef", "ZZ09QX", "short"]


def reference_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    matches = [(0, "assign", m.span(), 8) for m in assignments if len(m[2]) >= 8]
    matches += [(1, "access", m.span(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    matches += [(2, "hex", m.span(), 32) for m in re.finditer("[0-9a-f]+", text)]
    valid_matches = [
        (a, order, kind, b)
        for order, kind, (a, b), min_length in matches
        if b - a >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(valid_matches)]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS + ["token=", "0123456789abcdef" * 2])).map(
        "".join
    )
)
def test_known_patterns_match_reference(text):
    pattern_spans = [span for span in SCANNER.spans(text) if span.kind != "random"]
    assert pattern_spans == reference_pattern_matches(text)


def test_assignment_span_starts_at_keyword_but_only_value_is_checked_and_redacted():
    text = "😀 API_KEY': 'hunter22' password=seven77"
    assert SCANNER.spans(text) == [("assign", 2, 21)]
    assert SCANNER.redacted(text, "*") == "😀 API_KEY': '*' password=seven77"


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ],
    ids=["base62", "base64", "base36", "base32"],
)
def test_detects_random_keys_without_keyword(chance, alphabet):
    keys = [
        "".join(chance.choices(alphabet, k=chance.randint(24, 64))) for _ in range(300)
    ]
    detected = [
        SCANNER.spans(f"é see {key}, thanks") == [("random", 6, 6 + len(key))]
        for key in keys
    ]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha256(b"x").hexdigest().upper(),
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.com")),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQl",
        "01HZX3K9QF7M2VB8T4NCW6RJ5D",
        "65f1c2ab9e3d47a0b8c41d2e",
        "90817263549081726354908",
        "parseXMLHttpRequestV2",
        "src/gfx/vk_cmd_buf_ctx2",
        "RTX_CFG_DBG_LVL_MSK_0_1",
        "internationalizations",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "-" * 5000,
    ],
    ids=lambda text: text[:12],
)
def test_ignores_digests_identifiers_and_long_words(harmless):
    assert SCANNER.spans(f"see {harmless}.") == []


def test_prose_has_no_findings(chance):
    assert (
        SCANNER.spans(
            " ".join(generate_text(chance, 20_000, lang) for lang in SYLLABLES)
        )
        == []
    )


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(documents, chance):
    clean_rows = generate_edge_case_rows(chance)
    long_prefix = "😀 " * 300_000
    assert_same_rows(
        [
            (doc_id, list(map(tuple, spans)))
            for doc_id, spans in collect_rows(
                find_secrets(
                    documents([*clean_rows, (1, long_prefix + SAMPLE_SECRET)]), SCANNER
                )
            )
        ],
        [(doc_id, []) for doc_id, _ in clean_rows]
        + [(1, [("random", 600_000, 600_024)])],
    )
    assert find_secrets(documents([]), SCANNER).isEmpty()


def test_redaction_masks_overlapping_findings_once_and_preserves_other_text(documents):
    docs = documents(
        [
            (1, f"token = '{'ab12' * 8}' or {SAMPLE_SECRET}==.", "aa"),
            (2, None),
            (3, "fine"),
        ]
    )
    expected = documents(
        [(1, "token = '[secret]' or [secret].", "aa"), (2, None), (3, "fine")]
    )
    assert_same_rows(redact_secrets(docs, SCANNER), collect_rows(expected))
    assert redact_secrets(documents([]), SCANNER).isEmpty()


def test_report_hashes_known_pattern_spans_and_lists_all_spans(spark, tmp_path):
    text = f"é {SAMPLE_SECRET} Secret:{'ab12' * 8} AKIA{'Q7' * 6}"
    pattern_spans = "assign:27:66,hex:34:66,access:67:83"
    assert_same_rows(
        secret_spans(spark, write_documents(tmp_path, [(1, text), (2, None)])),
        [
            (
                1,
                1,
                1,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"random:2:26,{pattern_spans}",
                1,
            ),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
        ],
    )
