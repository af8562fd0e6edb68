"""Secret scanning tests. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import re
import textwrap
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerloom.llm import jobs
from ledgerloom.llm.key_formats import OPENSSH_MAGIC, detect_private_key_format
from ledgerloom.llm.secret_scan import PATTERN_KINDS, Span, find_secrets, scan_secrets
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def noise(length: int) -> bytes:
    return hashlib.shake_128(b"made up").digest(length)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header: dict, signature_length: int) -> str:
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', noise(signature_length))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
PKCS1 = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, noise(64))] * 8)
KEYS = {
    "pkcs1": PKCS1,
    "dsa": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, noise(64))] * 5),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "pkcs8": encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM_ID, encode_der(4, PKCS1)
    ),
    "pkcs8_encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, noise(96)),
    ),
    "openssh": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(encode_ssh_strings(b"ssh-ed25519", noise(32)), noise(136)),
    "jwk": b'{"kty": "oct", "k": "bWFkZSB1cCBmb3IgYSB0ZXN0"}',
}


def find_confirmed_secrets(text: str) -> list[Span]:
    return [span for span in find_secrets(text) if span.kind not in PATTERN_KINDS]


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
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


FRAGMENTS = [
    "toKEN",
    "ſecret",
    "api_key",
    "=",
    ": ",
    "'",
    "AKIA",
    "AB12CD",
    "0123456789abcdef",
    "short",
    " ",
    "😀",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@examples(deadline=None, database=None, max_examples=300)
def test_pattern_spans_match_reference_implementation(text):
    assert [
        span[:3] for span in find_secrets(text) if span.kind in PATTERN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize("key_format", KEYS)
@pytest.mark.parametrize(
    "spell", [armoured, lambda key: armoured(key, "\\n"), b64, bytes.hex]
)
def test_detects_key_in_any_encoding_unless_truncated(key_format, spell):
    encoded_key = spell(KEYS[key_format])
    assert find_confirmed_secrets(f"😀 {encoded_key} end") == [
        Span("private_key", 2, 2 + len(encoded_key), key_format)
    ]
    assert find_confirmed_secrets(spell(KEYS[key_format][:-3])) == []


@pytest.mark.parametrize(
    "text",
    [
        armoured(noise(300)),
        b64(encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, noise(270)))),
        b64(
            encode_der(
                0x30, encode_der(2, b"\0"), RSA_ALGORITHM_ID, encode_der(4, PKCS1[:-1])
            )
        ),
        b64(b"an ordinary sentence that somebody encoded"),
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ],
    ids=[
        "noise",
        "public key",
        "wrong inner length",
        "prose",
        "short signature",
        "unsigned",
        "odd header",
    ],
)
def test_does_not_report_false_positives(text):
    assert find_confirmed_secrets(text) == []


def test_detects_signed_tokens_and_encoded_credentials():
    signed_token = make_jwt({"alg": "RS256", "typ": "JWT"}, 256)
    assert find_confirmed_secrets(f"Bearer {signed_token}.") == [
        Span("signed_token", 7, 7 + len(signed_token), "RS256")
    ]
    double_encoded_key = b64(b64(armoured(PKCS1).encode()).encode())
    encoded_secrets = [
        b64(b"user=nobody password=not-a-real-one"),
        signed_token.encode().hex(),
        double_encoded_key,
    ]
    assert [
        (span.kind, span.format)
        for span in find_confirmed_secrets(" ".join(encoded_secrets))
    ] == [
        ("encoded", "assign"),
        ("encoded", "signed_token"),
        ("encoded", "encoded"),
    ]


def test_detects_shortest_credentials_in_base64(spark):
    kind_by_credential = {
        "token=abcdefgh": "assign",
        "password=not-real": "assign",
        "AKIA" + "MADEUP00" * 2: "access",
    }
    encoded_cases = [
        (b64(plaintext.encode()).rstrip("="), kind)
        for plaintext, kind in kind_by_credential.items()
    ]
    encoded_cases += [(textwrap.fill(text, 8), kind) for text, kind in encoded_cases]
    findings_df = scan_secrets(
        documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(encoded_cases)]
        )
    )
    expected = [
        (doc_id, "encoded", 0, len(text), kind)
        for doc_id, (text, kind) in enumerate(encoded_cases)
    ]
    assert to_multiset(findings_df.selectExpr("doc_id", "inline(spans)")) == Counter(
        expected
    )


@pytest.mark.parametrize("key_format", KEYS)
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    "])
@pytest.mark.parametrize("width", [16, 30, 64, 76])
def test_detects_line_wrapped_key_without_pem_markers(key_format, line_break, width):
    wrapped_key, truncated_key = (
        line_break.join(textwrap.wrap(b64(KEYS[key_format][:end]), width))
        for end in (None, -3)
    )
    for prefix in ("", "key: ", f"key:{line_break}", f"a{line_break}key{line_break}"):
        text = f"{prefix}{wrapped_key}{line_break}the{line_break}end"
        assert find_confirmed_secrets(text) == [
            Span("private_key", len(prefix), len(prefix + wrapped_key), key_format)
        ]
    assert find_confirmed_secrets(truncated_key) == []


def test_detects_multiline_credential_without_merging_adjacent_credentials():
    wrapped = textwrap.fill(b64(b"x " * 25 + b"password=not-a-real-one"), 76)
    assert find_confirmed_secrets(wrapped) == [
        Span("encoded", 0, len(wrapped), "assign")
    ]
    line = b64(b"password=not-a-real-one!")
    assert [span[1:3] for span in find_confirmed_secrets(f"{line}\n{line}")] == [
        (0, 32),
        (33, 65),
    ]


@pytest.mark.parametrize(
    "data, found", [(b"token=abcdefgh", 1), (b"nothing to see", 0)]
)
def test_deeply_nested_base64_is_fully_decoded(data, found):
    for _ in range(20):
        data = base64.encodebytes(data)
    assert len(find_confirmed_secrets(data.decode())) == found


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=6))
@examples(deadline=None, database=None, max_examples=300)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, replacement):
    assert detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (None, *KEYS)


def test_scans_full_text_of_every_row(spark):
    secret_rows = [
        (1, f"{prose(1, 60_000)} {armoured(PKCS1)}"),
        (2, make_jwt({"alg": "HS256"}, 32)),
        (3, "TOKEN :12345678"),
    ]
    counts_df = scan_secrets(
        documents(spark, [*EDGE_CASE_ROWS, *secret_rows])
    ).selectExpr("doc_id", "size(spans)")
    assert to_multiset(counts_df) == Counter(
        [(1, 1), (2, 1), (3, 1), *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert to_tuples(scan_secrets(documents(spark, []))) == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(unhex('ff')), ' token=abcdefgh') AS text"
    )
    assert to_tuples(scan_secrets(invalid_utf8_df).selectExpr("inline(spans)")) == [
        ("assign", 2, 16, None)
    ]


def test_job_matches_reference_spans(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(jobs.secret_findings(spark, medium_data)) == Counter(expected)
