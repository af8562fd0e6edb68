"""Detect credentials in text.

Three kinds are detected by pattern matching alone. Any other candidate that looks encoded is decoded and reported
only if it parses as a private key or signed token, or contains another credential. This avoids false positives on
images, base64 checksums and public keys.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, product
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.key_formats import (
    decode_base64,
    decode_candidate,
    detect_private_key_format,
    detect_signature_algorithm,
)
from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches, split_text_batches

# Pattern-matched kinds, then structurally validated kinds. This order breaks ties between spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")

# Patterns for an assignment to a name such as `password`, an access key id, and a long hexadecimal number.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_NUMBER = r"[0-9a-f]{32,}"
MIN_ASSIGNED_LENGTH = 8
# Base64 length of the shortest credential that can be confirmed: an assignment to the shortest name.
MIN_ENCODED_LENGTH = math.ceil((len("token=") + MIN_ASSIGNED_LENGTH) * 4 / 3)

_ASSIGNMENT = re.compile(ASSIGNMENT, re.ASCII)
_PLAIN_PATTERNS = {"access": re.compile(ACCESS_KEY), "hex": re.compile(HEX_NUMBER)}
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----(?P<body>[A-Za-z0-9+/=\\\s]++)-----END \1-----"
)
_LINE_BREAKS = re.compile(r"\\+[rn]|\s")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?P<header>e[wy][\w-]{10,}+)\.[\w-]*+\.(?P<signature>[\w-]{32,}+)",
    re.ASCII,
)
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_LINE_WRAP = r"[ \t]*(?:[\r\n]|\\+[rn]){1,2}[ \t]*"
_WRAPPED_BASE64 = (
    f"{_BASE64_CHAR}(?:(?:{_LINE_WRAP})?{_BASE64_CHAR}){{{MIN_ENCODED_LENGTH - 1},}}"
)
_PADDING = f"(?:=?{_LINE_WRAP}==?(?!=)|=?=?)"
# Base64 characters on one or more lines. A match cannot start at the letter of an escaped line break.
_ENCODED_RUN = re.compile(
    rf"(?:(?<!{_BASE64_CHAR})|(?<=\\[rn]))(?!(?<=\\)[rn]){_WRAPPED_BASE64}+{_PADDING}"
)
_ENCODED_LINE = re.compile(f"(?:{_LINE_WRAP})?(?P<digits>{_BASE64_CHAR}+=*|=+)")
# Prefilter with no false negatives. Arrow evaluates it in one linear pass, so most texts skip the full scan.
_ANY_CANDIDATE = "|".join([ASSIGNMENT, ACCESS_KEY, "-----BEGIN ", _WRAPPED_BASE64])


class Span(NamedTuple):
    """A finding: its kind, its code point range [start, end), and the format that confirmed it, if any."""

    kind: str
    start: int
    end: int
    format: str | None = None


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's doc_id and its `spans` from `find_secrets`. Empty or null texts have no spans.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids need no special handling.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, format: string>>"
    return map_batches(select_id_and_text(documents), _scan_texts, schema)


def find_secrets(text: str) -> list[Span]:
    """Return findings sorted by start, then kind. Assignment spans include the name. Different kinds may overlap."""
    spans = [*_find_pattern_spans(text), *_find_confirmed_spans(text)]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match["value"]) >= MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in _PLAIN_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def _find_confirmed_spans(text: str) -> list[Span]:
    spans = []

    def record_and_mask(match: re.Match, kind: str, detected_format: str | None) -> str:
        """Record a confirmed match and mask it with spaces so that its substrings are not reported again."""
        if not detected_format:
            return match[0]
        spans.append(Span(kind, *match.span(), detected_format))
        return " " * len(match[0])

    def mask_pem_key(match: re.Match) -> str:
        return record_and_mask(
            match,
            "private_key",
            detect_private_key_format(
                decode_base64(_LINE_BREAKS.sub("", match["body"]))
            ),
        )

    def mask_jwt(match: re.Match) -> str:
        return record_and_mask(
            match,
            "signed_token",
            detect_signature_algorithm(match["header"], match["signature"]),
        )

    masked_text = _JWT_PATTERN.sub(mask_jwt, _PEM_BLOCK.sub(mask_pem_key, text))
    for run in _ENCODED_RUN.finditer(masked_text):
        spans += _find_decoded_spans(
            list(_ENCODED_LINE.finditer(masked_text, *run.span()))
        )
    return spans


def _find_decoded_spans(lines: Sequence[re.Match]) -> Iterator[Span]:
    """Yield keys and credentials from consecutive lines, decoded together or separately. No two spans share a line."""
    single_lines = [range(i, i + 1) for i in range(len(lines))]
    multiline = [
        indices
        for indices in dict.fromkeys(
            _candidate_line_ranges([len(line["digits"]) for line in lines])
        )
        if len(indices) > 1
    ]
    decoded = {
        indices: decode_candidate("".join(lines[i]["digits"] for i in indices))
        for indices in [*multiline, *single_lines]
    }
    reported, scanned = set(), set()

    def record_span(indices: range, kind: str, detected_format: str) -> Span:
        reported.update(indices)
        return Span(
            kind,
            lines[indices[0]].start("digits"),
            lines[indices[-1]].end(),
            detected_format,
        )

    for indices, data in decoded.items():
        if reported.isdisjoint(indices) and (
            key_format := detect_private_key_format(data)
        ):
            yield record_span(indices, "private_key", key_format)

    line_kinds = [
        _detect_encoded_secret_kind(_as_text(decoded[indices]))
        for indices in single_lines
    ]
    for indices in multiline:
        # Scan each line in at most one multiline candidate, or the work would multiply with each level of nesting.
        if (
            reported.isdisjoint(indices)
            and scanned.isdisjoint(indices)
            and (text := _as_text(decoded[indices]))
        ):
            scanned.update(indices)
            if not all(line_kinds[i] for i in indices) and (
                secret_kind := _detect_encoded_secret_kind(text)
            ):
                yield record_span(indices, "encoded", secret_kind)
    for indices, secret_kind in zip(single_lines, line_kinds):
        if secret_kind and reported.isdisjoint(indices):
            yield record_span(indices, "encoded", secret_kind)


def _candidate_line_ranges(widths: Sequence[int]) -> Iterator[range]:
    """Yield line ranges that may encode one value: all lines, or an equal-width run plus shorter adjacent lines.

    The first or last line may be a word from the surrounding text, so ranges are tried with and without each.
    """
    yield from (
        range(*bounds) for bounds in product((0, 1), (len(widths), len(widths) - 1))
    )
    end = 0
    for width, run in groupby(widths):
        start, end = end, end + len(list(run))
        has_head = start > 0 and widths[start - 1] < width
        has_tail = end < len(widths) and widths[end] < width
        yield from (
            range(*bounds)
            for bounds in product((start - has_head, start), (end + has_tail, end))
        )


def _as_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ""


def _detect_encoded_secret_kind(text: str) -> str | None:
    """Return the first non-hex credential kind in decoded text. Decoding shortens the text, so recursion terminates."""
    return (
        next((span.kind for span in find_secrets(text) if span.kind != "hex"), None)
        if text
        else None
    )


def _scan_texts(batches: Batches) -> ColumnBatches:
    for batch in split_text_batches(batches):
        hits = pc.match_substring_regex(batch["text"], _ANY_CANDIDATE).to_pylist()
        yield batch["doc_id"], [
            find_secrets(text.as_py()) if hit else []
            for text, hit in zip(batch["text"], hits)
        ]
