"""Test the secret-scanning automata against Python's `re` module. All credentials here are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from pricelake.llm.automata import compile_patterns
from pricelake.llm.queries import secret_spans
from pricelake.llm.secret_scan import SecretRule, find_secrets, redact_secrets
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
MIN_LENGTHS = {"assign": 6, "access": 20, "hex": 24}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= MIN_LENGTHS[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = "token ToKen toKen passwd api_key APIKEY secret AKIA AKIAMADEUP00 0123abcdef9".split()
    fragments += [*"==::  \"'é😀\nx-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefgh",
        "a" * 12,
        "a" * 12,
        "token",
        "=abcdefgh",
    ]
    texts.append("é token" + " " * 5000 + "=" + "ab" * 600_000)
    texts.append(generate_text(1, 100_000) + " secret:'made-up'")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in secret_spans(spark, str(tmp_path)).collect():
        spans = reference_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(s[0] == k for s in spans) for k in REFERENCE_PATTERNS
        ]


@pytest.mark.parametrize(
    "pattern", ["a(b|ca)*c", "(?i)ab?a{2,3}", "é[^b]+b", r"(a|b)+\sé", "[^ab]c"]
)
def test_single_pass_finds_all_match_end_offsets(pattern):
    text = "".join(random.Random(3).choices("aaAbbcé ", k=700))
    ends = {
        end for end in range(len(text) + 1) if re.search(rf"{pattern}\Z", text[:end])
    }
    data = np.frombuffer(text.encode(), np.uint8)
    accept_masks = compile_patterns(["ab", pattern]).accepted_after(data)
    assert (
        set(np.flatnonzero(accept_masks & 2) + 1)
        == {len(text[:end].encode()) for end in ends}
        != set()
    )


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    for pattern in ("(a|b)*abb", "(a*b*)*ab(b|b)", "abb"):
        assert len(compile_patterns([pattern]).moves) == 4


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?", "[é-ü]", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_rejects_pattern_exceeding_max_states():
    with pytest.raises(ValueError, match="states"):
        compile_patterns(["a[ab]{20}"], max_states=1000)


def test_detects_known_secret_formats_and_ignores_prose(spark):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    fake_secrets = {
        "private_key": f"{pem_boundary.format('BEGIN')}\nTUFERSBVUA==\n{pem_boundary.format('END')}",
        "web_token": "eyJmadeUp.eyJmadeUp.not-signed",
        "service_token": "ghp_" + "MadeUp" * 6,
        "bearer": "Bearer " + "made-up." * 4,
        "url_password": "://user:made-up",
    }
    texts = [f"é {secret}@end" for secret in fake_secrets.values()]
    actual = values(
        find_secrets(documents(spark, [*texts, generate_text(1, 5000)])), "secrets"
    )
    assert [[tuple(secret)[:3] for secret in secrets] for secrets in actual] == [
        *[[(kind, 2, 2 + len(secret))] for kind, secret in fake_secrets.items()],
        [],
    ]


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    cases = {
        'é token = "' + "ab" * 20 + '" é': 'é token = "[REDACTED]" é',
        "AKIA" + "X" * 16 + " and " + "0" * 24: "[REDACTED] and [REDACTED]",
        "ftp://user:made-up@host.example": "ftp://user:[REDACTED]@host.example",
        "password=short": "password=short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_secrets(documents(spark, cases))
    assert values(redacted_df, "text") == [*cases.values()]
    assert not any(values(find_secrets(redacted_df), "secrets"))


def test_handles_custom_rules_conflicting_columns_duplicates_and_empty_input(spark):
    rules = [SecretRule("pin", lead="pin ", value=r"\d+", min_length=4)]
    docs_df = with_conflicting_columns(
        documents(spark, ["pin 123 pin 0000"] * 2), "Secrets", "_masked"
    )
    assert values(find_secrets(docs_df, rules), "secrets") == [[("pin", 8, 16, 12)]] * 2
    redacted_df = redact_secrets(docs_df, rules, mask="*")
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "text", "_masked") == [("pin 123 pin *", "mine")] * 2
    assert (
        find_secrets(docs_df.limit(0)).isEmpty()
        and redact_secrets(docs_df.limit(0)).isEmpty()
    )
