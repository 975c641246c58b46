"""Structural validation of private keys and signed tokens."""

import base64
import binascii
import json
import re

# Maps DER tags (ITU-T X.690) to the one-character codes used in tag patterns: integer, octet
# string, object identifier, sequence, and the context tags 0 and 1.
_TAG_LETTERS = {
    0x02: "i",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
# Field layouts of private key formats: PKCS #1 (RFC 8017), OpenSSL's DSA, SEC 1 (RFC 5915) and
# PKCS #8, plain and encrypted (RFC 5958).
_KEY_TAG_PATTERNS = {
    "rsa_key": r"i{9}s?",
    "dsa_key": r"i{6}",
    "ec_key": r"io0?1?",
    "pkcs8_key": r"iso0?1?",
    "encrypted_key": r"so",
}
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JWT algorithm (RFC 7518, RFC 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(64, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}
_MAX_NESTING = 16

Element = tuple[int, bytes]


def decode_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe base64, ignoring padding and whitespace. None if invalid."""
    encoded = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars="-_", validate=True
        )
    except (binascii.Error, ValueError):
        return None


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key format, or None for other data such as public keys or certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_body(data[len(_OPENSSH_MAGIC) :]) else None
    outer = _parse_der_elements(data) if data.startswith(b"\x30") else None
    if not outer or len(outer) > 1:
        return None
    fields = _parse_der_elements(outer[0][1])
    tags = "".join(_TAG_LETTERS.get(tag, "?") for tag, _ in fields)
    kind = next(
        (
            kind
            for kind, pattern in _KEY_TAG_PATTERNS.items()
            if re.fullmatch(pattern, tags)
        ),
        None,
    )
    if kind == "encrypted_key":
        return (
            kind
            if _get_algorithm_oid(fields[0][1]).startswith(_ENCRYPTION_SCHEMES)
            else None
        )
    if kind is None or fields[0][1] not in (b"\0", b"\1"):
        return None
    return kind if kind != "pkcs8_key" or _get_algorithm_oid(fields[1][1]) else None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the JWT header names a signing algorithm and the signature size matches it."""
    parts = [decode_base64(part) for part in (header, payload, signature)]
    if None in parts:
        return False
    try:
        header_fields = json.loads(parts[0])
    except (ValueError, RecursionError):
        return False
    algorithm = (
        str(header_fields.get("alg")) if isinstance(header_fields, dict) else None
    )
    return len(parts[2]) in _SIGNATURE_SIZES.get(algorithm, ())


def _parse_der_elements(data: bytes, depth: int = 0) -> list[Element] | None:
    """Parse DER into (tag, content) pairs, or return None if malformed or nested too deeply."""
    elements, offset = [], 0
    while offset < len(data):
        if offset + 2 > len(data) or data[offset + 1] == 0x80 or depth > _MAX_NESTING:
            return None
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size & 0x80:
            n_octets = size & 0x7F
            size = int.from_bytes(data[offset : offset + n_octets])
            offset = offset + n_octets
        content = data[offset : offset + size]
        offset = offset + size
        is_constructed = tag & 0x20
        if offset > len(data) or (
            is_constructed and _parse_der_elements(content, depth + 1) is None
        ):
            return None
        elements.append((tag, content))
    return elements


def _get_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if there is none."""
    fields = _parse_der_elements(identifier)
    return fields[0][1] if fields and _TAG_LETTERS.get(fields[0][0]) == "d" else b""


def _is_openssh_body(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(0, 3)
    n_trailing_bytes = len(data) - skip_strings(offset + 4, 2)
    # Authenticated ciphers append a 16-byte tag.
    return int.from_bytes(data[offset : offset + 4]) == 1 and n_trailing_bytes in (
        0,
        16,
    )
