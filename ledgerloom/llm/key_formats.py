"""Structural validation that distinguishes private keys and signed tokens from random bytes.

Public keys and certificates are also well formed, but have different structures and are not treated as secrets.
"""

import base64
import json
import re

# ASN.1 tags (X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037, RFC 8812).
RSA_SIGNATURE_BYTES = (128, 256, 384, 512, 1024)
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": RSA_SIGNATURE_BYTES,
    "RS384": RSA_SIGNATURE_BYTES,
    "RS512": RSA_SIGNATURE_BYTES,
    "PS256": RSA_SIGNATURE_BYTES,
    "PS384": RSA_SIGNATURE_BYTES,
    "PS512": RSA_SIGNATURE_BYTES,
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}

# Maximum DER nesting depth; no key format exceeds it.
_MAX_NESTING = 16
_HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2})++")


def decode_candidate(candidate: str) -> bytes:
    """Decode a string as hex, falling back to base64. Return empty bytes if it is neither."""
    return (
        bytes.fromhex(candidate)
        if _HEX_BYTES.fullmatch(candidate)
        else decode_base64(candidate)
    )


def decode_base64(candidate: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = candidate.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format name if the entire input parses as a private key, otherwise None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(data.removeprefix(OPENSSH_MAGIC))
        if data.startswith(bytes([SEQUENCE])):
            return _detect_der_format(data)
    except ValueError:
        return None
    fields = _parse_json_object(data)
    return "jwk" if "kty" in fields and fields.keys() & {"d", "k"} else None


def detect_signature_algorithm(header: str, signature: str) -> str | None:
    """Return the token header's `alg` if the signature length is valid for that algorithm, otherwise None."""
    algorithm = str(_parse_json_object(decode_base64(header)).get("alg"))
    return (
        algorithm
        if len(decode_base64(signature)) in SIGNATURE_BYTES.get(algorithm, ())
        else None
    )


def _detect_der_format(data: bytes) -> str | None:
    ((_, content),) = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(content))
    has_version = tags[0] == INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (INTEGER,) * 9:
        return "pkcs1"
    if has_version and tags == (INTEGER,) * 6:
        return "dsa"
    if has_version and tags[:2] == (INTEGER, OCTET_STRING) and len(values[1]) >= 20:
        return "sec1"
    if (
        has_version
        and tags[:3] == (INTEGER, SEQUENCE, OCTET_STRING)
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8" if len(_parse_der_elements(values[2])) == 1 else None
    if tags == (SEQUENCE, OCTET_STRING) and _parse_algorithm_oid(values[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "pkcs8_encrypted"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, value), *_ = _parse_der_elements(identifier)
    return value if tag == OBJECT_ID else b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER into (tag, content) pairs. Raise ValueError on a length mismatch at any level or excessive nesting."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > len(data) or depth > _MAX_NESTING:
            raise ValueError("an element does not fit its parent")
        content = data[offset : offset + length]
        offset = offset + length
        if tag & CONSTRUCTED:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    """Validate the OpenSSH layout: cipher, KDF, KDF options, key count (must be 1), public key and private key."""
    for _ in range(3):
        _, data = _read_ssh_string(data)
    num_keys = int.from_bytes(data[:4])
    data = data[4:]
    public_key, data = _read_ssh_string(data)
    private_key, authentication_tag = _read_ssh_string(data)
    key_type, _ = _read_ssh_string(public_key)
    return (
        "openssh"
        if num_keys == 1
        and key_type
        and private_key
        and len(authentication_tag) in (0, 16)
        else None
    )


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a string is cut short")
    return data[4:end], data[end:]


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data) if data.lstrip().startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}
