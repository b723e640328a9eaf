"""Finding credentials in documents, with a look inside before anything unusual is reported."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word that announces a secret, then its value; ASCII letters of either case.
ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
_HEX_OF_EITHER_CASE = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}")

# Runs that may hold an encoded key, and three such runs joined by dots.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----\s*((?:[A-Za-z-]+: [^\n]*\n)*)([A-Za-z0-9+/=\s]+)-----END \1-----"
)

# Tags of the key encodings' elements; constructed ones hold further elements.
INTEGER, BYTES, OBJECT, SEQUENCE = 0x02, 0x04, 0x06, 0x30
_CONSTRUCTED = 0x20


def decode_base64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64 with or without padding; None if it is neither."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the header and payload of a signed web token decode to JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(decode_base64(x) or b"") for x in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(x, dict) for x in parts) and isinstance(parts[0].get("alg"), str)


def elements(data: bytes, depth: int = 16) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that fill ``data`` exactly; None unless all lengths nest down to the leaves."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data) or not depth:
            return None
        tag, length, start = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or start + size > len(data):
                return None
            length, start = int.from_bytes(data[start : start + size], "big"), start + size
        at = start + length
        if at > len(data) or tag & _CONSTRUCTED and elements(data[start:at], depth - 1) is None:
            return None
        found.append((tag, data[start:at]))
    return found


def is_private_key(data: bytes) -> bool:
    """Whether data encodes a private key, by the members of its outermost sequence.

    Public keys, certificates and signatures nest as well, but have others.
    """
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    members = elements(outer[0][1])
    tags = [tag for tag, _ in members]

    def names_algorithm(member: tuple[int, bytes]) -> bool:
        return member[0] == SEQUENCE and [tag for tag, _ in elements(member[1])][:1] == [OBJECT]

    if tags == [SEQUENCE, BYTES]:  # encrypted: how, then the key
        return names_algorithm(members[0])
    if tags[:1] != [INTEGER] or members[0][1] not in (b"\0", b"\1"):
        return False
    # After the version: the key itself, an algorithm and its key, or the numbers of an RSA or DSA key.
    of_algorithm = tags[1:3] == [SEQUENCE, BYTES] and names_algorithm(members[1])
    return tags[1:2] == [BYTES] or of_algorithm or len(tags) >= 6 and set(tags) <= {INTEGER, SEQUENCE}


def is_shell_key(data: bytes) -> bool:
    """Whether data is a private key file of secure shell: its length-prefixed fields fill it exactly."""
    magic, at, fields = b"openssh-key-v1\0", 15, 0
    if not data.startswith(magic):
        return False
    while at + 4 <= len(data):
        # Cipher, key derivation and its options come before the number of keys, which is a plain one.
        at += 4 + (0 if fields == 3 else int.from_bytes(data[at : at + 4], "big"))
        fields += 1
    return at == len(data) and fields >= 6


def base_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans that count by their form alone: assigned values of 8 characters or more, access keys, long hex runs."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def confirmed_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans that decode to the structure of a private key or a signed token."""
    found = []
    if "-----BEGIN " in text:
        for m in _ARMOUR.finditer(text):
            data = decode_base64(m[3])
            # Under headers that say so, the whole key is encrypted, in blocks of 8 bytes.
            hidden = data and "ENCRYPTED" in m[2] and len(data) % 8 == 0
            if data and (hidden or is_private_key(data) or is_shell_key(data)):
                found.append(("private_key", *m.span()))
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    # The first byte of a sequence and the first three of a key file of secure shell fix these characters.
    if "M" in text or "b3Bl" in text:
        for m in _BASE64.finditer(text):
            if m[0].startswith(("M", "b3Bl")) and (data := decode_base64(m[0])):
                if is_private_key(data) or is_shell_key(data):
                    found.append(("encoded_key", *m.span()))
    if "30" in text:
        # A lower-case run may touch capitals that are not part of it.
        for start, end in {m.span() for runs in (HEX, _HEX_OF_EITHER_CASE) for m in runs.finditer(text)}:
            run = text[start:end]
            if run.startswith("30") and len(run) % 2 == 0 and is_private_key(bytes.fromhex(run)):
                found.append(("encoded_key", start, end))
    return found


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every document.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: counts of
    the spans that count by their form alone and a digest of their list, then
    all spans, with those confirmed by their decoded structure. A span reads
    ``kind:start:end`` in code points; spans are ordered by start, then kind.

    A null text counts as an empty one and has none. Rows with the same id, or
    none, are searched each. Other columns are ignored; an empty table gives an
    empty result.
    """
    order = {kind: i for i, kind in enumerate((*KINDS, "private_key", "signed_token", "encoded_key"))}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base = base_secrets(text or "")
                every = base + confirmed_secrets(text or "")
                for spans in (base, every):
                    spans.sort(key=lambda x: (x[1], order[x[0]]))
                counts = [sum(kind == x[0] for x in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(every)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, types))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def find_secrets_at(spark, folder: str) -> DataFrame:
    """Credentials in a folder's ``documents``."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
