"""All keys, tokens and passwords in these tests are synthetic, built from sequential or random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries
from tabvote.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    secrets_in,
)
from tabvote.sources.tables import read_table
from tests.support.compare import assert_same_rows


def _encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def _encode_base64(data):
    return base64.b64encode(data).decode()


def _encode_pem(label, data):
    lines = textwrap.wrap(_encode_base64(data), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def _make_jwt(algorithm, signature_size):
    parts = [
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"test"}',
        bytes(signature_size),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def _encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


NUMBER = _encode_der(2, bytes(range(1, 41)))
VERSION = _encode_der(2, b"\0")
ALGORITHM = _encode_der(0x30, _encode_der(6, bytes.fromhex("2b6570")))
RSA = _encode_der(0x30, VERSION, *[NUMBER] * 8)
PKCS8 = _encode_der(
    0x30, VERSION, ALGORITHM, _encode_der(4, _encode_der(4, bytes(range(32))))
)
EC = _encode_der(
    0x30,
    _encode_der(2, b"\1"),
    _encode_der(4, bytes(range(200, 232))),
    _encode_der(0xA0, _encode_der(6, b"\x2b\x81")),
)
ENCRYPTED = _encode_der(
    0x30,
    _encode_der(0x30, _encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    _encode_der(4, bytes(48)),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + _encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + _encode_ssh_strings(b"p", b"s")
)


def _find_spans_with_regex(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (assignment_pattern, re.I | re.A, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 0, 20),
        ("[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, flags, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


CONFIRMED_SECRETS = [
    ("rsa_key", _encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_key", _encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_key", "\n  ".join(textwrap.wrap(_encode_base64(RSA), 76))),
    ("pkcs8_key", _encode_base64(PKCS8)),
    ("pkcs8_key", _encode_base64(_encode_pem("PRIVATE KEY", PKCS8).encode())),
    ("ec_key", EC.hex().upper()),
    ("encrypted_key", _encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED)),
    ("openssh_key", _encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    ("signed_token", _make_jwt("HS256", 32)),
    ("signed_token", _make_jwt("RS256", 256)),
]


@pytest.mark.parametrize(("kind", "secret"), CONFIRMED_SECRETS)
def test_detects_well_formed_keys_and_tokens(kind, secret):
    assert secrets_in(f"😀 {secret}, and so on") == [(kind, 2, 2 + len(secret))]


@pytest.mark.parametrize(
    "lookalike",
    [
        _encode_pem("RSA PRIVATE KEY", RSA[:-1]),
        _encode_pem(
            "RSA PRIVATE KEY", RSA.replace(NUMBER, b"\x02\x29" + NUMBER[2:], 1)
        ),
        _encode_pem(
            "PUBLIC KEY", _encode_der(0x30, ALGORITHM, _encode_der(3, bytes(33)))
        ),
        _encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-1]),
        _encode_base64(random.Random(1).randbytes(3000)),
        _make_jwt("HS256", 31),
        _make_jwt("none", 32),
        _make_jwt(["HS256"], 32),
    ],
)
def test_no_false_positives_on_lookalikes(lookalike):
    assert secrets_in(lookalike) == []


_TEXT_FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCD1234",
    "abcdef012345",
]


@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_detection_matches_regex_reference(text):
    assert secrets_in(text) == _find_spans_with_regex(text)


def test_handles_edge_case_rows(table):
    long_text = "QUJD" * 300_000 + " token" + " " * 100_000 + "=123456"
    texts = [
        None,
        "",
        long_text,
        "AKIA" + "TEST" * 4,
        "0" * 24,
        *(text for _, text in CONFIRMED_SECRETS),
    ]
    rows = [*enumerate(texts), (None, "passwd:made-up"), (None, "passwd:made-up")]
    expected = [(doc_id, secrets_in(text or "")) for doc_id, text in rows]
    assert_same_rows(find_secrets(table(rows)), expected)
    assert find_secrets(table([])).isEmpty()


def test_redaction_preserves_non_secret_content(table):
    text_with_secrets = (
        f'é token = "{"ab" * 20}"; {_encode_pem("RSA PRIVATE KEY", RSA)}!'
    )
    rows = [(2, None), (3, "password: short"), (None, "")]
    redacted_df = redact_secrets(table([(1, text_with_secrets), *rows]))
    assert_same_rows(
        redacted_df, table([(1, 'é token = "[SECRET]"; [SECRET]!'), *rows])
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        spans = _find_spans_with_regex(doc.text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    assert_same_rows(queries.leaked_secrets(spark, sample_dir), expected)
