"""Tests for credential detection and redaction. All keys, passwords and hosts are fake and grant no access."""

import hashlib
import random
import re

import pytest

from feedwright.llm import credentials, queries
from feedwright.llm.credentials import (
    COMPLEMENTS,
    find_credentials,
    redact_credentials,
    scan_text,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, generate_text

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000" + "TEST00"
HIGH_ENTROPY_TOKEN = "q7Zx2Lm9Rt4Vb8Nc1Kd5Hf3Jg6Pw0YsA"
HEX_TOKEN = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:15],
        HIGH_ENTROPY_TOKEN,
        HEX_TOKEN,
        HEX_TOKEN[:31],
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "apiKey",
    ),
    *(
        "to\u212aen",
        "ſecret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        " ",
        "\n",
        "\n\n",
        "😀",
        "abcd",
        "12345678",
        "user=ann ",
    ),
    *(
        "https://db.example.org ",
        "host: db.example.org ",
        "pwd=hunt3r! ",
        "x" * 30 + " ",
        "\n[other]\n",
    ),
]


def generate_mixed_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"checksum {HIGH_ENTROPY_TOKEN}", []),
        ("user=ann visits https://db.example.org", []),
        ("pwd=hunt3r!", []),
        (f"see https://docs.example.org/d/{HIGH_ENTROPY_TOKEN}/edit", []),
        (f"{FAKE_ACCESS_KEY} AbstractSingletonFactory2Bean", ["access"]),
        (f"{FAKE_ACCESS_KEY} and {HIGH_ENTROPY_TOKEN}", ["access", "random"]),
        (f"{FAKE_ACCESS_KEY}\n \r\n{HIGH_ENTROPY_TOKEN}", ["access"]),
        (f"{FAKE_ACCESS_KEY}\n[backup]\n{HIGH_ENTROPY_TOKEN}", ["access"]),
        (FAKE_ACCESS_KEY + " " * 200 + HIGH_ENTROPY_TOKEN, ["access", "random"]),
        (FAKE_ACCESS_KEY + " " * 201 + HIGH_ENTROPY_TOKEN, ["access"]),
        (
            "host: db.example.org\nuser: ann\npwd: hunt3r!",
            ["host", "account", "password"],
        ),
        (
            "pg://ann:hunt3r@db.example.org:5432/x",
            ["url", "url_password", "url_account"],
        ),
        (f'login=ann token = "{HEX_TOKEN}"', ["account", "assign", "hex"]),
    ],
)
def test_low_confidence_candidates_require_nearby_complement(text, kinds):
    assert [finding.kind for finding in scan_text(text, 200)] == kinds


def test_redacts_url_with_long_username_or_password(spark):
    # Fake credentials for testing only.
    logins = [
        ("aws", HIGH_ENTROPY_TOKEN * 10),
        ("u" * 65, "hunt3r"),
        ("u." * 100_000, "p!" * 100_000),
    ]
    df = make_df(
        spark,
        [
            (f"https://{user}:{password}@repo.example.org/",)
            for user, password in logins
        ],
        "text string",
    )
    assert (
        collect_sorted_rows(redact_credentials(df), "text")
        == [("https://[REDACTED]:[REDACTED]@[REDACTED]/",)] * 3
    )


@pytest.mark.parametrize(
    "tokens", [[HIGH_ENTROPY_TOKEN * 22], [HIGH_ENTROPY_TOKEN * 4] * 3]
)
@pytest.mark.parametrize("step", [1, -1])
def test_link_distance_excludes_intervening_candidate_values(tokens, step):
    # Fake credentials for testing only.
    secret = HIGH_ENTROPY_TOKEN[::-1] + "MadeUp00"
    token_lines = [f"aws_session_token={token}" for token in tokens]
    text = "\n".join(
        [
            f"aws_access_key_id={FAKE_ACCESS_KEY}",
            *token_lines,
            f"aws_secret_access_key={secret}",
        ][::step]
    )
    values = [
        text[finding.value_start : finding.value_end]
        for finding in scan_text(text, 200)
    ]
    assert values == [FAKE_ACCESS_KEY, *tokens, secret][::step]


def test_candidate_linking_matches_brute_force():
    for text in generate_mixed_texts(2000):
        candidates = credentials._find_candidates(text)
        value_positions = {
            pos
            for candidate in candidates
            for pos in range(candidate.value_start, candidate.value_end)
        }

        def is_linked(candidate, other, excluded_positions=value_positions) -> bool:
            first, second = sorted((candidate, other), key=lambda c: c.value_start)
            boundaries = [
                match.start()
                for match in credentials._SCOPE_BOUNDARY_PATTERN.finditer(text)
            ]
            crosses_boundary = any(
                first.value_end <= pos < second.value_start for pos in boundaries
            )
            distance = sum(
                pos not in excluded_positions
                for pos in range(first.value_end, second.value_start)
            )
            within_range = first.value_end <= second.value_start and distance <= 40
            return (
                other.role in COMPLEMENTS[candidate.role]
                and within_range
                and not crosses_boundary
            )

        expected = [
            c
            for c in candidates
            if c.strong or any(is_linked(c, other) for other in candidates)
        ]
        assert sorted(scan_text(text, 40)) == sorted(expected), repr(text)
        assert {
            c
            for c in candidates
            if any(is_linked(c, other, excluded_positions=()) for other in candidates)
        } <= set(expected)


def test_counts_and_digests_match_reference_scan(spark, tmp_path, sample_documents):
    long_texts = [
        f"{generate_text(1, 100_000)} {FAKE_ACCESS_KEY}",
        "a" * 500_000,
        f"user=ann pwd=hunt3r {FAKE_ACCESS_KEY} " * 10_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_mixed_texts(1500),
        *long_texts,
        *(document["text"] for document in sample_documents),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = find_high_confidence_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        formatted_findings = ",".join(
            f"{finding.kind}:{finding.start}:{finding.end}"
            for finding in scan_text(text or "", 200)
        )
        expected.append((doc_id, *counts, digest, formatted_findings))
    assert (
        collect_sorted_rows(
            queries.secret_findings(
                spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
            )
        )
        == expected
    )


def test_redacts_all_credential_values_and_preserves_other_text(spark):
    cases = [
        (None, None),
        ("", ""),
        ("user=ann", "user=ann"),
        (f'😀 token = "{HEX_TOKEN}" end', '😀 token = "[REDACTED]" end'),
        (f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}", "[REDACTED] [REDACTED]"),
        (f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}", "[REDACTED] [REDACTED]"),
        ("pg://ann:hunt3r@db.example.org/x", "pg://[REDACTED]:[REDACTED]@[REDACTED]/x"),
    ]
    df = make_df(
        spark,
        [(n, text, 7) for n, (text, _) in enumerate(cases)],
        "record int, text string, findings int",
    )
    redacted_df = redact_credentials(df)
    assert collect_sorted_rows(redacted_df, "record", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]
    assert find_credentials(redacted_df).filter("size(findings) > 0").count() == 0
