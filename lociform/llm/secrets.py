"""Secret scans: find credentials in texts and confirm encoded keys by their structure.

Three kinds are found by pattern alone: assignments (``password = ...``), access key ids and
long hexadecimal runs. Base64, hexadecimal and token candidates are reported as keys only after
they have been decoded and their structure holds: nested lengths of ASN.1 and SSH keys add up,
and a signed token's header is JSON that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: The lines of a key may end in escapes, as in JSON and source code, where a slash may be escaped too.
PEM = re.compile(r"-----BEGIN [A-Z ]*KEY-----([A-Za-z0-9+/=\s]*(?:\\+[nrt/][A-Za-z0-9+/=\s]*)*)"
                 r"-----END [A-Z ]*KEY-----")
NOT_BASE64 = re.compile(r"\s+|\\+[nrt]|\\+(?=/)")
BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
HEX_BYTES = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
#: Starts where no part of a token precedes, so a long run of letters is read once.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,}+)\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]{16,})")

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KEY_KINDS = ("key", "signed_token")

#: A text without a match of this pattern (read by a linear-time matcher) has no secret.
ANY_CANDIDATE = (r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{16}|"
                 r"-----BEGIN |[A-Za-z0-9+/]{40}|[0-9A-F]{64}|"
                 r"[A-Za-z0-9_-]{8}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]{16}")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _asn1_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The (tag, start, end) items that fill ``data[start:end]``, or None if lengths don't fit."""
    items = []
    while start < end:
        if end - start < 2:
            return None
        tag, length, at = data[start], data[start + 1], start + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > end:
            return None
        items.append((tag, at, at + length))
        start = at + length
    return items


def is_asn1_key(data: bytes) -> bool:
    """Whether ``data`` is an ASN.1 private key: RSA, DSA, EC, PKCS#8 or encrypted PKCS#8."""
    outer = _asn1_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    items = _asn1_items(data, *outer[0][1:])
    if not items:
        return False
    tags = [tag for tag, _, _ in items]
    if tags[:3] == [0x02, 0x30, 0x04] or tags == [0x30, 0x04]:  # PKCS#8, plain or encrypted
        algorithm = _asn1_items(data, *items[tags.index(0x30)][1:])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[:2] == [0x02, 0x04] and data[items[0][1]:items[0][2]] == b"\x01":  # EC
        return len(items) > 1
    if tags == [0x02] * 6:  # DSA: version 0 and five numbers
        return data[items[0][1]:items[0][2]] == b"\x00"
    return len(tags) >= 9 and set(tags[:9]) == {0x02}  # RSA: version and eight numbers


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key, or a chain of strings that starts with a key type."""
    magic = b"openssh-key-v1\0"
    at, fields = (len(magic) if data.startswith(magic) else 0), []
    private = at > 0
    while at + 4 <= len(data) and len(fields) < (3 if private else 16):
        length = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + length > len(data):
            return False
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    if private:
        return len(fields) == 3 and at + 4 < len(data)
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def _decoded(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _json_object(part: str) -> dict:
    try:
        value = json.loads(_decoded(part.translate({45: 43, 95: 47})))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in characters, by start and then by kind.

    Spans of one kind do not overlap; spans of different kinds may.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = [m.span() for m in PEM.finditer(text)
            if is_asn1_key(d := _decoded(NOT_BASE64.sub("", m[1]))) or is_ssh_key(d)]
    for pattern, decode in ((BASE64, lambda m: _decoded(m[0].rstrip("="))),
                            (HEX_BYTES, lambda m: bytes.fromhex(m[0]))):
        keys += [m.span() for m in pattern.finditer(text)
                 if not any(a < m.end() and m.start() < b for a, b in keys)
                 and (is_asn1_key(d := decode(m)) or is_ssh_key(d))]
    found += [("key", a, b) for a, b in keys]
    found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
              if isinstance(_json_object(m[1]).get("alg"), str)]
    rank = {kind: k for k, kind in enumerate(BASE_KINDS + KEY_KINDS)}
    return sorted(found, key=lambda s: (s[1], rank[s[0]], s[2]))


def _per_text(batches: Iterator[pa.RecordBatch], make) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by what ``make(texts, may_match)`` returns."""
    for batch in batches:
        texts = batch.column("text")
        may_match = pc.fill_null(pc.match_substring_regex(texts, ANY_CANDIDATE), False)
        yield make(batch, texts, may_match.to_pylist())


def scan_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Find the secrets of every row: ``id_column`` and ``spans``, an array of (kind, start, end).

    A null or empty text has none. Repeated rows are scanned one by one; other columns are not
    read. Start and end count characters; the end is exclusive.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make(batch, texts, may_match):
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py())]
                 if m else [] for t, m in zip(texts, may_match)]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)],
                                          names=["id", "spans"])
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _per_text(b, make), f"id {id_type}, spans {SPANS_TYPE}"
                           ).withColumnRenamed("id", id_column)


def redact(text: str) -> str:
    """``text`` with every secret replaced by ``[kind]``; overlapping secrets count as one."""
    merged: list[list] = []
    for kind, start, end in find_secrets(text):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    parts, at = [], 0
    for kind, start, end in merged:
        parts += [text[at:start], f"[{kind}]"]
        at = end
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of ``text`` replaced and ``n_chars`` counted anew where they were.

    All rows stay. Texts without secrets, nulls and other columns are unchanged.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                       F.col("text").alias("text"))
    schema = rows.schema

    def make(batch, texts, may_match):
        clean = [redact(t.as_py()) if m else None for t, m in zip(texts, may_match)]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(clean, pa.string())],
                                          names=["row", "text"])
    done = rows.mapInArrow(lambda b: _per_text(b, make), schema)
    new = F.coalesce(F.col("text"), F.col("row.text"))
    changed = F.col("text").isNotNull() & (F.col("text") != F.col("row.text"))
    values = {c: F.col(f"row.`{c}`") for c in columns} | {"text": new}
    if "n_chars" in columns:
        values["n_chars"] = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)
                                   ).otherwise(F.col("row.n_chars"))
    return done.select(*[v.alias(c) for c, v in values.items()])


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (the
    digest of the spans of these three kinds) and ``spans``, all spans as ``kind:start:end``.
    """
    found = scan_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
