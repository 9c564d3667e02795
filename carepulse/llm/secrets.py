"""Secrets in texts, found by pattern and confirmed by structure.

Three plain kinds are reported as they match: ``assign`` (a value given to a word
such as password or token), ``access`` (access key ids) and ``hex`` (long runs of hex
digits).  Base64 and hex candidates are then decoded and parsed; only those whose
inside is what it claims to be are reported besides:

* ``jwt``: a signed token, whose first part is a JSON header that names an algorithm
  and whose second part is a JSON object;
* ``der``: a key in ASN.1 encoding, whose nested lengths fit and whose parts are those
  of a private or public key;
* ``ssh``: a key in OpenSSH's encoding, whose length-prefixed fields fit and begin with
  a key type.

Spans count code points from 0, the end exclusive.  Null and empty texts have none.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from binascii import Error as Base64Error
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carepulse.llm.text import add_text_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
JWT = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]+\.ey[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Runs of base64, also over several lines of equal kind, as in key files.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
#: The first letters of encoded keys: an ASN.1 sequence, OpenSSH's file mark, a field of up to 255 bytes.
KEY_STARTS = ("M", "b3BlbnNzaC1rZXkt", "AAAA")

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "jwt", "der", "ssh")
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def _json(part: str) -> dict | None:
    try:
        found = json.loads(b64decode(part + "=" * (-len(part) % 4), altchars=b"-_", validate=True))
    except (Base64Error, ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def is_signed_token(text: str) -> bool:
    """Whether ``header.payload.signature`` decodes to a header with an algorithm and an object."""
    header, payload, _ = text.split(".")
    head = _json(header)
    return head is not None and isinstance(head.get("alg"), str) and _json(payload) is not None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the ASN.1 values that fill ``data``; None if lengths don't fit."""
    at, items = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            wide = size & 127
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide]), at + wide
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence with the parts of a key.

    Private keys begin with a version number, followed by the algorithm or the key's
    numbers; public keys have an algorithm's identifier and a bit string.
    """
    outer = der_items(data)
    if outer is None or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = der_items(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _ in parts]
    if tags[0] == 0x02 and len(parts[0][1]) == 1:
        numbers = len(tags) >= 6 and set(tags) == {0x02}
        wrapped = tags[1] == 0x30 and 0x04 in tags[2:] and bool(der_items(parts[1][1]))
        return numbers or wrapped or tags[1] == 0x04
    return tags == [0x30, 0x03] and (der_items(parts[0][1]) or [(0, b"")])[0][0] == 0x06


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH key: length-prefixed fields, the first one a type."""
    mark = b"openssh-key-v1\0"
    private = data.startswith(mark)
    at, fields = len(mark) * private, []
    while at + 4 <= len(data) and len(fields) < (3 if private else 99):
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    if private:
        return len(fields) == 3
    # a second type begins another key
    return at == len(data) and len(fields) > 1 and [i for i, x in enumerate(fields) if re.match(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+$", x)] == [0]


KEY_TESTS = (("der", is_der_key), ("ssh", is_ssh_key))


def _decoded(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=")
    try:
        return b64decode(text + "=" * (-len(text) % 4), validate=True)
    except Base64Error:
        return b""


def _key_sizes(text: str, begin: int) -> list[int]:
    """The bytes that a key at ``begin`` of base64 ``text`` may have by its own lengths, most first."""

    def read(at: int, n: int) -> bytes:
        first = begin + at // 3 * 4
        return _decoded(text[first : first + (at % 3 + n + 2) // 3 * 4])[at % 3 : at % 3 + n]

    if text.startswith("M", begin):
        head = read(0, 6)
        wide = head[1] & 127 if len(head) > 1 and head[1] > 127 else 0
        return [2 + wide + int.from_bytes(head[2 : 2 + wide])] if wide else [2 + head[1]] if len(head) > 1 else []
    private = text.startswith(KEY_STARTS[1], begin)
    at, left, sizes = 15 * private, 3 if private else 99, []
    while left and len(size := read(at, 4)) == 4 and (at := at + 4 + int.from_bytes(size)) * 4 <= (len(text) - begin) * 3:
        sizes.append(at)
        left -= 1
    if private:  # then the number of keys, as many public ones and the private part
        n = read(at, 4)
        at += 4
        for _ in range(min(int.from_bytes(n), 99) + 1):
            at += 4 + int.from_bytes(read(at, 4))
        return [at]
    return sizes[::-1]


def _keys_in_lines(text: str) -> list[tuple[str, int, int]]:
    """Keys that fill some whole lines of a run of base64."""
    lines = [m.span() for m in re.finditer(r"[A-Za-z0-9+/]+", text)]
    flat = "".join(text[a:b] for a, b in lines)
    begins = [0, *accumulate(b - a for a, b in lines)]
    ends = {end: k for k, end in enumerate(begins[1:])}
    found, k = [], 0
    while k < len(lines):
        begin, last = begins[k], k
        for size in _key_sizes(flat, begin) if flat.startswith(KEY_STARTS, begin) else []:
            end = begin - (-size * 4 // 3)
            if end - begin >= 40 and end in ends:
                data, last = _decoded(flat[begin:end]), ends[end]
                stop = len(text) if last == len(lines) - 1 else lines[last][1]
                kinds = [kind for kind, test in KEY_TESTS if test(data)]
                if kinds:
                    found += [(kind, lines[k][0], stop) for kind in kinds]
                    break
                last = k
        k = last + 1
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text as ``kind, start, end``, in order of start, then of kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.append(("der", *m.span()))
    if ".ey" in text:
        found += [("jwt", *m.span()) for m in JWT.finditer(text) if is_signed_token(m[0])]
    if any(start in text for start in KEY_STARTS):
        for m in BASE64.finditer(text):
            whole = []
            if m[0].startswith(KEY_STARTS):
                data = _decoded(m[0])
                whole = [(kind, *m.span()) for kind, test in KEY_TESTS if test(data)]
            if not whole and "\n" in m[0]:  # the run may go on into lines that aren't the key's
                whole = [(kind, m.start() + a, m.start() + b) for kind, a, b in _keys_in_lines(m[0])]
            found += whole
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``: an array of ``kind, start, end`` for each whole text."""

    def compute(texts: pa.Array) -> list:
        rows = [find_secrets(text or "") for text in texts.to_pylist()]
        return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own] for own in rows], _ARROW)]

    return add_text_columns(docs, [StructField("secrets", ArrayType(SPAN))], compute)


_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
