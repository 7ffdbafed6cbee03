"""Secret scan: patterns propose spans, decoding confirms the structured ones.

Assignments, cloud access keys and long hex strings are reported as matched.
Key files, signed tokens and encoded keys are reported only if what they hold
decodes and its parts have the lengths that they declare.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.llm.rows import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_LEAST = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
PEM = re.compile(r"""-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\"',]+)-----END \1-----""")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ENCODED_KEY = re.compile(r"M[A-Za-z0-9+/]{63,}={0,2}")

#: What may part the lines of a key: white space, its escaped forms, a
#: backslash before a line's end or a slash, and the seam of two string literals.
BREAK = r"""(?:\s|\\+(?:[nrt]|(?![nrt\\]))|["'][\s+,]*["'])"""
BREAKS = re.compile(f"{BREAK}+")

#: Object identifiers of password-based encryption (PKCS#5 and PKCS#12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "private_key", "signed_token", "encoded_key"]


def unbase64(text: str, url_safe: bool = False) -> bytes | None:
    """The bytes that base64 text stands for, or None if it is not base64."""
    packed = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(packed + "=" * (-len(packed) % 4), altchars=b"-_" if url_safe else None, validate=True)
    except (binascii.Error, ValueError):
        return None


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values in ``data``, if their lengths fill it."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        parts.append((tag, data[at : at + length]))
        at += length
    return parts


def is_der_key(data: bytes | None) -> bool:
    """Whether ``data`` is one DER sequence that starts with a version number,
    as PKCS#1, PKCS#8 and SEC 1 private keys do, or an encrypted PKCS#8 key:
    a password-based method and the octets that it made."""
    outer = der_parts(data) if data else None
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_parts(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        method = der_parts(inner[0][1])
        return bool(method) and method[0][0] == 0x06 and method[0][1].startswith(PASSWORD_BASED)
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and len(inner[0][1]) == 1


def is_openssh_key(data: bytes | None) -> bool:
    """Whether ``data`` has the OpenSSH magic and length-prefixed names."""
    magic = b"openssh-key-v1\0"
    if not data or not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):  # cipher, key derivation and its options
        length = int.from_bytes(data[at : at + 4], "big")
        at += 4 + length
        if at > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_signed_token(text: str) -> bool:
    """Whether the first part is a JSON header that names its algorithm."""
    try:
        header = json.loads(unbase64(text.split(".")[0], url_safe=True) or b"")
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


class Digits(NamedTuple):
    """A way to write bytes as text."""

    start: re.Pattern  # first digits of a DER sequence, not within other digits
    line: re.Pattern  # breaks and the digits up to the next one
    bits: int  # of a digit
    least: int  # digits of a key
    padding: re.Pattern
    decode: Callable[[str], bytes | None]


DIGITS = [
    Digits(re.compile(r"M(?=[A-P][A-Za-z0-9+/]{6})(?:(?<![A-Za-z0-9+/]M)|(?<=\\[nrt]M))"), re.compile(f"{BREAK}*([A-Za-z0-9+/]+)"), 6, 64, re.compile("={0,2}"), unbase64),
    Digits(re.compile(r"30(?=[0-9A-Fa-f]{14})(?:(?<![0-9A-Fa-f]30)|(?<=[A-F]30)(?=[0-9a-f]{30}))"), re.compile(f"{BREAK}*([0-9A-Fa-f]+)"), 4, 32, re.compile(""), bytes.fromhex),
]


def read_digits(text: str, at: int, count: int, digits: Digits) -> tuple[bytes | None, int]:
    """What the next ``count`` digits stand for, breaks left out, and where
    they end; None if there are fewer."""
    lines = []
    while count and (m := digits.line.match(text, at)):
        at = min(m.end(), m.start(1) + count)
        lines.append(text[m.start(1) : at])
        count -= at - m.start(1)
    return None if count else digits.decode("".join(lines)), at


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of DER keys in base64 or hex, also over several lines.

    The length that a sequence declares says which digits belong to it,
    whatever follows.  Sequences within another one are not looked at.
    """
    found = []
    for digits in DIGITS:
        end = 0
        for m in digits.start.finditer(text):
            head = read_digits(text, m.start(), 48 // digits.bits, digits)[0] if m.start() >= end else None
            if not head:
                continue
            width = max(0, head[1] - 0x80)
            length = 2 + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1]) + width
            count = -(-8 * length // digits.bits)
            if width > 4 or not digits.least <= count <= len(text) - m.start():
                continue
            data, after = read_digits(text, m.start(), count, digits)
            if data and der_parts(data) and der_parts(data[2 + width :]):
                end = after
                if is_der_key(data):
                    found.append((m.start(), digits.padding.match(text, after).end()))
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LEAST] if ":" in text or "=" in text else []
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN" in text:
        for m in PEM.finditer(text):
            data = unbase64(BREAKS.sub("", m[2]))
            if is_der_key(data) or is_openssh_key(data):
                found.append(("private_key", *m.span()))
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    keys = [(a, b) for kind, a, b in found if kind == "private_key"]
    outside = lambda at: not any(a <= at < b for a, b in keys)
    keys += [x for x in encoded_keys(text) if outside(x[0])]
    keys += [m.span() for m in ENCODED_KEY.finditer(text) if is_der_key(unbase64(m[0])) and outside(m.start())]
    found += [("encoded_key", a, b) for a, b in keys if ("private_key", a, b) not in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of kind,
    start and end (code points, end exclusive).

    Null and empty texts have none, repeated rows are reported each, and
    other columns of ``docs`` play no part.
    """
    return map_texts(docs, lambda text: (find_secrets(text),), "secrets array<struct<kind: string, start: long, end: long>>")
