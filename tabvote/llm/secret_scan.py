"""Secret detection by pattern matching and by decoding and validating candidates.

Patterns match assignments to names like ``password``, cloud access key IDs and long hex strings.
Any other base64 or hex string is reported only if it decodes to a private key or signed token,
possibly through several layers of encoding. Other high-entropy data, such as images, public keys
and certificates, is ignored.

Scanning is a projection, so it needs no shuffle and also works on streaming DataFrames.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import make_text_udf
from tabvote.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)
from tabvote.llm.spans import SPANS_TYPE, Span, apply_edits

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[SECRET]"

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{24,}")

# Matches a literal or JSON-escaped line break and any indentation after it.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_PEM_BLOCK = re.compile(
    rf"-----BEGIN ([A-Z0-9 ]++)-----(?:{_LINE_BREAK}[A-Za-z-]++: [A-Za-z0-9,-]++)*+"
    r"((?:[A-Za-z0-9+/=\s]|\\[rn])*+)-----END \1-----"
)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]{40,}+={0,2}")
_BASE64_LINES = re.compile(
    rf"(?:[A-Za-z0-9+/]{{40,128}}+{_LINE_BREAK})++[A-Za-z0-9+/]*+={{0,2}}"
)
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
_JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=(e[\w-]{15,}+)\.([\w-]*+)\.([\w-]{40,}+))", re.ASCII
)
# Every finding matches this prefilter, which Arrow evaluates much faster than the full patterns.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_KEYWORDS})|AKIA|-----BEGIN|[0-9a-f]{{24}}|[A-Za-z0-9+/_-]{{40}}"
)
_MAX_DECODE_DEPTH = 3


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (kind, start, end), sorted by start, for each row.

    Spans of different kinds may overlap; on equal starts, pattern matches come first. Assignment
    spans include the name. Texts are never truncated, and null or empty text yields no spans.
    Rows are processed independently, so IDs may be duplicated or null.
    """
    scan_udf = make_text_udf(
        lambda texts: _scan_with_prefilter(texts, secrets_in, lambda _: []), SPANS_TYPE
    )
    return docs.select("doc_id", scan_udf("text").alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret with PLACEHOLDER, preserving assignment names and null texts."""
    redact_udf = make_text_udf(
        lambda texts: _scan_with_prefilter(texts, _redact, str), "string"
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf("text"))
    )


def secrets_in(text: str) -> list[Span]:
    """Return the spans of all secrets in a text, sorted by start."""
    spans = [Span("assign", *match.span()) for match in _find_assignments(text)]
    spans += [Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)]
    spans += [Span("hex", *match.span()) for match in _LOWER_HEX.finditer(text)]
    return sorted(
        [*spans, *_find_validated_secrets(text, _MAX_DECODE_DEPTH)],
        key=lambda span: span.start,
    )


def _scan_with_prefilter(
    texts: pa.Array, scan_fn: Callable, default_fn: Callable
) -> list:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    pairs = zip(texts.to_pylist(), prefilter_mask, strict=True)
    return [scan_fn(text) if matched else default_fn(text) for text, matched in pairs]


def _find_assignments(text: str) -> Iterator[re.Match]:
    return (m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_VALUE_LENGTH)


def _redact(text: str) -> str:
    ranges = [
        (span.start, span.end) for span in secrets_in(text) if span.kind != "assign"
    ]
    ranges += [match.span(2) for match in _find_assignments(text)]
    return apply_edits(text, [(start, end, PLACEHOLDER) for start, end in ranges])


def _find_validated_secrets(text: str, max_depth: int) -> list[Span]:
    """Return the spans of structurally valid keys and tokens, dropping nested spans."""
    spans = [
        Span("signed_token", match.start(), match.end(3))
        for match in _JWT_CANDIDATE.finditer(text)
        if is_signed_token(*match.groups())
    ]
    for match, data in _decode_candidates(text):
        if data and (
            kind := detect_private_key_kind(data)
            or _detect_nested_secret_kind(data, max_depth)
        ):
            spans.append(Span(kind, *match.span()))
    outermost: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not outermost or span.end > outermost[-1].end:
            outermost.append(span)
    return outermost


def _decode_candidates(text: str) -> Iterator[tuple[re.Match, bytes | None]]:
    for match in _PEM_BLOCK.finditer(text):
        yield match, decode_base64(re.sub(_LINE_BREAK, "", match[2]))
    for pattern in (_BASE64_LINES, _BASE64_LINE):
        for match in pattern.finditer(text):
            yield match, decode_base64(re.sub(_LINE_BREAK, "", match[0]))
    for match in _ANY_HEX.finditer(text):
        yield match, bytes.fromhex(match[0]) if len(match[0]) % 2 == 0 else None


def _detect_nested_secret_kind(data: bytes, max_depth: int) -> str | None:
    """Return the kind of the first secret in decoded text, e.g. a key file embedded in a config."""
    nested_spans = (
        _find_validated_secrets(data.decode(), max_depth - 1)
        if max_depth > 1 and data.isascii()
        else []
    )
    return nested_spans[0].kind if nested_spans else None
