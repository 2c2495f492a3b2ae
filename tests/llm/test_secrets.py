"""Credentials found by pattern and by structure.  All credentials here are made up for the test."""

import base64
import json
import re

from wayfold.llm.secrets import confirmed_spans, find_secrets, is_private_key, pattern_spans


def _element(tag, data):
    size = len(data)
    length = bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])
    return bytes([tag]) + length + data


def _key(numbers=8, size=40):
    """A made-up key of ascending bytes in the usual encoding."""
    parts = [_element(2, b"\0")] + [_element(2, bytes(range(1, size))) for _ in range(numbers)]
    return _element(0x30, b"".join(parts))


def _token(header):
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{part(header)}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"


def _plain(text):
    """The pattern rules, written as find everything, then drop what is too short."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found)


def test_patterns():
    texts = [
        "PassWord = 'abc123' secret:short token=abc api_key: \"abcdefg\" apikey==x=y=z=1",
        "paſſword=abcdef toKen=abcdef AKIA" + "A" * 15 + " AKIA" + "A" * 16 + "AKIA",
        "0123456789abcdef01234567 0123456789abcdef0123456 x" + "a" * 100,
        "token=token=secret=password", "é😀 secret=1234567",
    ]
    for text in texts:
        assert pattern_spans(text) == _plain(text)


def test_structure_is_checked():
    key = _key()
    body = base64.b64encode(key).decode()
    assert is_private_key(key) and not is_private_key(key[:-1]) and not is_private_key(key + b"\0")
    assert not is_private_key(b"") and not is_private_key(b"\x30\x84\xff\xff\xff\xff")
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:64]}\n{body[64:]}\n-----END RSA PRIVATE KEY-----"
    kinds = lambda text: [k for _, k, _ in confirmed_spans(text)]
    assert kinds(f"see {pem} there") == [3]
    assert kinds(pem.replace(body[:8], "AAAAAAAA")) == []
    assert kinds(f"x {body} y") == [4] and kinds(f"x {key.hex()} y") == [4]
    assert kinds("M" + "a" * 200) == [] and kinds("30" + "ab" * 100) == []
    assert kinds(_token({"alg": "HS256"})) == [5]
    assert kinds(_token({"typ": "none"})) == [] and kinds("e" + "y" * 20 + ".abcd.efgh") == []
    assert confirmed_spans(f"é😀 {body}")[0][0] == 3


def test_other_forms_of_key_files():
    # Made-up keys of ascending bytes.
    kinds = lambda text: [k for _, k, _ in confirmed_spans(text)]

    def pem(data, name="", headers="", line_break="\n"):
        body = base64.b64encode(data).decode()
        lines = [f"-----BEGIN {name}PRIVATE KEY-----", *headers.split("\n")] if headers else [f"-----BEGIN {name}PRIVATE KEY-----"]
        lines += [body[k : k + 64] for k in range(0, len(body), 64)]
        return line_break.join([*lines, f"-----END {name}PRIVATE KEY-----"])

    part = lambda x: len(x).to_bytes(4, "big") + x
    private = b"abcdabcd" + bytes(range(64))
    openssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(bytes(range(51))) + part(private)
    assert kinds(pem(openssh, "OPENSSH ")) == [3]
    assert kinds(pem(openssh[:-1], "OPENSSH ")) == kinds(pem(openssh.replace(b"abcdabcd", b"abcdabce"), "OPENSSH ")) == []

    by_password = lambda oid: _element(0x30, _element(0x30, _element(6, bytes.fromhex(oid)) + _element(5, b"")) + _element(4, bytes(range(96))))
    assert kinds(pem(by_password("2a864886f70d01050d"), "ENCRYPTED ")) == [3]
    assert kinds(pem(by_password("608648016503040201"), "ENCRYPTED ")) == []  # a digest

    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0123456789ABCDEF" * 2 + "\n"
    assert kinds(pem(bytes(range(160)), "RSA ", headers)) == [3]
    assert kinds(pem(bytes(range(161)), "RSA ", headers)) == kinds(pem(bytes(range(160)), "RSA ")) == []

    assert kinds(json.dumps({"key": pem(_key(), "RSA ")})) == kinds("KEY=" + pem(_key(), line_break="\\r\\n")) == [3]
    assert kinds(json.dumps(pem(bytes(range(160)), "RSA ", headers)).replace("/", "\\/")) == [3]


def test_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "x " * 200_000 + "secret=abcdef", 0), (None, "secret=abcdef", 0)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, found int")).collect()}
    assert {i: len(r.found) for i, r in got.items()} == {1: 0, 2: 0, 3: 1, None: 1}
    assert got[3].found[0].start == 400_000 and got[3].confirmed == []
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
