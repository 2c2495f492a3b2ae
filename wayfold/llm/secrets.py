"""Search for credentials in text, confirmed by their structure.

Patterns alone find assignments, access keys and hex runs.  Key files and signed tokens have an
inner structure, which is decoded and checked before they are reported, so random text of the
same alphabet is not:

- ``pem``: a PEM block of a private key, whose base64 body parses as a key encoding, or whose headers
  name a cipher that fits it; line breaks may be escaped, as in JSON;
- ``der``: a bare base64 run, or hex run, that parses as a private key encoding;
- ``jwt``: three dotted base64url parts whose first decodes to a token header naming an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.wordhash import text_slices

#: The kinds found by pattern, in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")

#: The kinds confirmed by structure; they follow the others.
CONFIRMED_KINDS = ("pem", "der", "jwt")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PEM = re.compile(
    r"-----BEGIN ((?:[A-Z0-9]+ )*)PRIVATE KEY-----([^-]*(?:-(?!----)[^-]*)*)-----END \1PRIVATE KEY-----"
)
_ESCAPED_BREAK = re.compile(r"\\+[nrt]")
_CIPHER = re.compile(r"[A-Z0-9-]+,((?:[0-9A-F]{16}){1,2})", re.IGNORECASE | re.ASCII)
#: Base64 of a sequence (first byte 0x30) begins with M.
_BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])M[A-Za-z0-9+/]{39,}={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{58,}")
#: Base64 of an opening brace and quote, or of a brace and white space, begins with e.
_JWT = re.compile(r"(?<![A-Za-z0-9_-])e[A-Za-z0-9_-]{7,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")

_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06

#: How the object ids of encryption by password begin: PKCS#5 and PKCS#12.
_BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

_OPENSSH = b"openssh-key-v1\0"


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that make up ``data`` exactly, or None if a length does not fit."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one sequence holding a private key, with all lengths fitting.

    That is a version number and key material, or a cipher by password and what it encrypted.
    """
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [_SEQUENCE, _OCTETS]:
        cipher = _elements(inner[0][1])
        return bool(cipher and inner[1][1]) and cipher[0][0] == _OBJECT_ID and cipher[0][1].startswith(_BY_PASSWORD)
    if not inner or len(inner) < 2 or inner[0][0] != _INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner[1:]]
    numbers = len(tags) >= 5 and set(tags) == {_INTEGER}  # RSA and DSA keys
    curve = tags[0] == _OCTETS and all(tag & 0xE0 == 0xA0 for tag in tags[1:])
    wrapped = tags[:2] == [_SEQUENCE, _OCTETS] and bool(_elements(inner[1][1]))
    return numbers or curve or wrapped


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is a key file of OpenSSH: cipher, key derivation, public keys and private part."""
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)

    def number() -> int:
        nonlocal at
        at += 4
        if at > len(data):
            raise ValueError("a number is cut off")
        return int.from_bytes(data[at - 4 : at], "big")

    def part() -> bytes:
        nonlocal at
        size = number()
        at += size
        if at > len(data):
            raise ValueError("a length does not fit")
        return data[at - size : at]

    try:
        cipher, _, _ = part(), part(), part()
        keys = [part() for _ in range(number())]
        private = part()
    except ValueError:
        return False
    # Some ciphers add a tag of 16 bytes; an open private part begins with one number twice.
    fits = len(data) - at in ((0,) if cipher == b"none" else (0, 16))
    return bool(keys) and len(private) >= 8 and fits and (cipher != b"none" or private[:4] == private[4:8])


def _is_pem_key(body: str) -> bool:
    """Whether what stands between the marks of a PEM block is a private key, after any headers."""
    lines = _ESCAPED_BREAK.sub("\n", body).replace("\\/", "/").split("\n")
    headers = dict(map(str.strip, line.split(":", 1)) for line in lines if ":" in line)
    data = _base64("".join("".join(line for line in lines if ":" not in line).split()))
    if "ENCRYPTED" in headers.get("Proc-Type", ""):
        cipher = _CIPHER.fullmatch(headers.get("DEK-Info", ""))
        # The start value is as long as a block of the cipher.
        return bool(cipher and data) and len(data) % (len(cipher[1]) // 2) == 0
    return is_private_key(data) or is_openssh_key(data)


def _base64(text: str, altchars: bytes | None = None) -> bytes:
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(_base64(part, b"-_"))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def confirmed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the keys and tokens whose structure checks out, in order."""
    found = []
    if "-----BEGIN" in text:
        blocks = [m for m in _PEM.finditer(text) if _is_pem_key(m[2])]
        found += [(m.start(), 3, m.end()) for m in blocks]
    keys = [m for m in _BASE64_KEY.finditer(text) if is_private_key(_base64(m[0]))]
    keys += [m for m in _HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    found += [(m.start(), 4, m.end()) for m in keys]
    found += [(m.start(), 5, m.end()) for m in _JWT.finditer(text) if _is_token_header(m[0].split(".")[0])]
    return sorted(found)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, found, confirmed`` for every row of ``docs``; whole texts are searched.

    Both are arrays of ``start, kind, end`` in order: ``found`` by pattern, ``confirmed`` by structure.
    Offsets count code points, the end is exclusive, and ``kind`` is a position in
    ``PATTERN_KINDS + CONFIRMED_KINDS``.  A null text holds nothing.  Other columns are not read.
    """
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def column(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
            return pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x] for x in spans], pa.list_(span))

        for batch in batches:
            for rows in text_slices(batch, "text"):
                texts = [t or "" for t in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], column(list(map(pattern_spans, texts))), column(list(map(confirmed_spans, texts)))],
                    names=["doc_id", "found", "confirmed"],
                )

    spans = "array<struct<start: int, kind: int, end: int>>"
    ids = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return ids.mapInArrow(run, f"doc_id long, found {spans}, confirmed {spans}")
