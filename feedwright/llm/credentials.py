"""Detect and redact secrets and their related credential components.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns are specific enough
to be reported on their own. Weak patterns, such as a username, a URL or a high-entropy string, are common in
harmless text. They are reported only if an interval join finds a complementary component nearby in the same
scope (a paragraph or a config file section). Scopes never span documents, so the join runs locally within
each row and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.frames import unique_column_name, sanitize_text, with_struct_fields

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTS = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
FINDINGS_TYPE = """array<struct<kind string, role string, strong boolean,
    start int, end int, value_start int, value_end int>>"""


class CredentialPattern(NamedTuple):
    """A regex for one credential component. The value (last group, or else the whole match) must pass ``accepts``."""

    name: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


class Finding(NamedTuple):
    """A match spanning ``[start, end)`` with its value at ``[value_start, value_end)``. Offsets are in code points."""

    kind: str
    role: str
    strong: bool
    start: int
    end: int
    value_start: int
    value_end: int


def _looks_random(value: str) -> bool:
    """Return whether a string has high entropy and switches often between lowercase, uppercase and digits."""
    char_classes = [
        char.isupper() + 2 * char.isdigit() for char in value if char.isalnum()
    ]
    transitions = sum(
        left != right for left, right in zip(char_classes, char_classes[1:])
    )
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return (
        len(set(char_classes)) == 3
        and transitions >= 0.4 * len(value)
        and entropy >= 3.5
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Order matters: findings with the same start offset are listed in this order. Every pattern must be valid in
# both Python's re module and RE2.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    CredentialPattern("access", IDENTIFIER, True, "AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", SECRET, True, "[0-9a-f]{32,}"),
    CredentialPattern(
        "password",
        SECRET,
        False,
        rf"""(?i:password|passwd|passphrase|pwd|(?:\b|_)pass|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT_PATTERN}"""
        r"""([^\s"',;&<>\[{$][^\s"',;&<>]{3,})""",
    ),
    CredentialPattern("url_password", SECRET, False, r"://[^\s/:@]+:([^\s/@\[]+)@"),
    CredentialPattern(
        "random", SECRET, False, "[A-Za-z0-9+/_-]{20,}={0,2}", _looks_random
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name|[_\x20]?id)?|login|\buid|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{2,}})",
    ),
    CredentialPattern("url_account", IDENTIFIER, False, r"://([^\s/:@\[]+):[^\s/@]+@"),
    CredentialPattern(
        "url",
        ENDPOINT,
        False,
        r"\b[A-Za-z][A-Za-z0-9+]{1,15}://(?:[^\s/@]+@)?([A-Za-z0-9.-]+(?::[0-9]+)?)",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([A-Za-z0-9-]+[.:][A-Za-z0-9.:-]+)",
    ),
)

_MATCHERS = [(spec, re.compile(spec.pattern, re.ASCII)) for spec in CREDENTIAL_PATTERNS]

# Any non-empty result includes a strong match or a secret, so texts with neither can be skipped.
_PREFILTER_PATTERN = "|".join(
    spec.pattern for spec in CREDENTIAL_PATTERNS if spec.strong or spec.role == SECRET
)

# A scope ends at a blank line, a [section] header or a line of dashes.
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n[ \t]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)"
)
_URL_PATTERN = re.compile(r"://\S+")


def find_credentials(
    documents: DataFrame, text_col: str = "text", max_distance: int = 200
) -> DataFrame:
    """Add a ``findings`` array of ``Finding`` structs, sorted by start offset and then ``CREDENTIAL_PATTERNS`` order.

    Each pattern yields leftmost, non-overlapping matches. Strong matches are always reported. A weak match is reported
    if no strong match has the same value span and a complementary component's value lies entirely before or after its
    own, within ``max_distance`` code points in the same scope. Values of other candidates in between, reported or not,
    do not count toward that distance. Null or empty text has no findings, and long text is never truncated.
    Duplicate rows are preserved, and an existing ``findings`` column is overwritten.
    """

    @F.arrow_udf(FINDINGS_TYPE)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return _findings_to_arrow(
            [findings for _, findings in _scan_batch(texts, max_distance)]
        )

    return with_struct_fields(
        documents, F.struct(scan_udf(sanitize_text(text_col)).alias("findings"))
    )


def redact_credentials(
    documents: DataFrame,
    text_col: str = "text",
    max_distance: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Like ``find_credentials``, but also replace each detected value with ``placeholder``, merging overlapping values.

    Texts without findings, including nulls, are unchanged. Finding offsets refer to the original text.
    """
    redacted_col = unique_column_name(documents, "redacted")

    @F.arrow_udf(f"findings {FINDINGS_TYPE}, {redacted_col} string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanned = _scan_batch(texts, max_distance)
        redacted = pa.array(
            [
                placeholder.join(_iter_unredacted_segments(*row)) if row[1] else None
                for row in scanned
            ],
            "string",
        )
        return pa.StructArray.from_arrays(
            [_findings_to_arrow([findings for _, findings in scanned]), redacted],
            ["findings", redacted_col],
        )

    return (
        with_struct_fields(documents, redact_udf(sanitize_text(text_col)))
        .withColumn(text_col, F.coalesce(redacted_col, text_col))
        .drop(redacted_col)
    )


def scan_text(text: str, max_distance: int) -> list[Finding]:
    """Return the credential findings in a single text, sorted by start offset."""
    candidates = _find_candidates(text)
    scope_bounds = [
        -1,
        *(match.start() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)),
        len(text),
    ]
    starts = {
        role: sorted(
            candidate.value_start for candidate in candidates if candidate.role == role
        )
        for role in COMPLEMENTS
    }
    ends = {
        role: sorted(
            candidate.value_end for candidate in candidates if candidate.role == role
        )
        for role in COMPLEMENTS
    }
    adjusted_offsets = _offsets_excluding_values(candidates)

    def has_nearby_complement(candidate: Finding) -> bool:
        scope_index, nearest_offsets = (
            bisect_left(scope_bounds, candidate.value_start),
            [],
        )
        for role in COMPLEMENTS[candidate.role]:
            before = bisect_right(ends[role], candidate.value_start)
            after = bisect_left(starts[role], candidate.value_end)
            nearest_offsets += (
                ends[role][max(before - 1, 0) : before]
                + starts[role][after : after + 1]
            )
        offsets_in_scope = (
            offset
            for offset in nearest_offsets
            if scope_bounds[scope_index - 1] < offset <= scope_bounds[scope_index]
        )
        return any(
            abs(adjusted_offsets[offset] - adjusted_offsets[candidate.value_start])
            <= max_distance
            for offset in offsets_in_scope
        )

    return sorted(
        (
            candidate
            for candidate in candidates
            if candidate.strong or has_nearby_complement(candidate)
        ),
        key=lambda finding: finding.start,
    )


def _scan_batch(texts: pa.Array, max_distance: int) -> list[tuple[str, list[Finding]]]:
    prefiltered_texts = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()
    return [
        (text, scan_text(text, max_distance) if text else [])
        for text in prefiltered_texts
    ]


def _findings_to_arrow(findings: list[list[Finding]]) -> pa.Array:
    fields = zip(
        Finding._fields, [pa.string(), pa.string(), pa.bool_(), *[pa.int32()] * 4]
    )
    return pa.array(findings, pa.list_(pa.struct(fields)))


def _find_candidates(text: str) -> list[Finding]:
    """Return accepted matches, skipping weak ones with an already matched value span and ``random`` ones in URLs."""
    url_bounds = [
        offset for match in _URL_PATTERN.finditer(text) for offset in match.span()
    ]
    candidates, seen_spans = [], set()
    for spec, matcher in _MATCHERS:
        for match in matcher.finditer(text):
            value_span = match.span(matcher.groups)
            is_random_in_url = (
                spec.name == "random"
                and bisect_right(url_bounds, value_span[0]) % 2 == 1
            )
            if (
                (spec.strong or value_span not in seen_spans)
                and not is_random_in_url
                and spec.accepts(match[matcher.groups])
            ):
                seen_spans.add(value_span)
                candidates.append(
                    Finding(
                        spec.name, spec.role, spec.strong, *match.span(), *value_span
                    )
                )
    return candidates


def _offsets_excluding_values(candidates: list[Finding]) -> dict[int, int]:
    """Map each value's start and end offset to the number of preceding code points that are outside all values."""
    depth_deltas = Counter(candidate.value_start for candidate in candidates)
    depth_deltas.subtract(candidate.value_end for candidate in candidates)
    adjusted_offsets = {0: 0}
    prev_offset = 0
    depth = 0
    for offset in sorted(depth_deltas):
        adjusted_offsets[offset] = adjusted_offsets[prev_offset] + (
            0 if depth else offset - prev_offset
        )
        prev_offset = offset
        depth = depth + depth_deltas[offset]
    return adjusted_offsets


def _iter_unredacted_segments(text: str, findings: list[Finding]) -> Iterator[str]:
    redacted_end = None
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if redacted_end is None or start > redacted_end:
            yield text[redacted_end:start]
        redacted_end = max(redacted_end or 0, end)
    yield text[redacted_end:]
