"""Find credentials in texts: keyword automaton, then anchored patterns, then checksums.

An Aho-Corasick automaton finds the few places where a keyword of some credential stands. Only
there is the credential's pattern tried, anchored at the keyword. Long hexadecimal runs have no
keyword; they are found by looking at every 16th byte only, since a run of 32 digits covers two
neighbouring ones. Token formats that carry a checksum are reported only if it fits.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import limit_batches

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KIND = "checked"
SPANS_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_WORDS = ("akia",)
CHECKED_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32
_STRIDE = MIN_HEX // 2
_HEX_DIGITS = b"0123456789abcdef"
_HEX_FLAGS = bytes(byte in _HEX_DIGITS for byte in range(256))
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ACCESS_WORDS), (CHECKED_KIND, CHECKED_WORDS)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def token_checksum(body: bytes) -> str:
    """The six base-62 digits of CRC-32 that end a checksummed token."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _keyword_spans(data: bytes) -> list[tuple[str, int, int]]:
    """Byte spans of the kinds that a keyword announces, leftmost and not overlapping per kind."""
    found, free = [], {"assign": 0, "access": 0, CHECKED_KIND: 0}
    # Lower-casing bytes changes A-Z only, and Latin-1 keeps one character per byte.
    for last, (kind, length) in _keywords().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(data, start)
            keep = match and len(match[2]) >= MIN_ASSIGNED
        elif kind == "access":
            match = ACCESS.match(data, start)
            keep = match and len(match[0]) >= MIN_ACCESS
        else:
            match = CHECKED.match(data, start)
            keep = match and token_checksum(match[1]) == match[2].decode()
        if match:
            free[kind] = match.end()
        if keep:
            found.append((kind, start, match.end()))
    return found


def _hex_spans(data: bytes) -> list[tuple[str, int, int]]:
    """Byte spans of all runs of at least MIN_HEX hexadecimal digits."""
    found, end = [], 0
    probes = data[::_STRIDE].translate(_HEX_FLAGS)
    at = probes.find(b"\x01\x01")
    while at >= 0:
        start = at * _STRIDE
        if start >= end:
            while start > end and data[start - 1] in _HEX_DIGITS:
                start -= 1
            run = HEX.match(data, start)
            end = run.end()
            if end - start >= MIN_HEX:
                found.append(("hex", start, end))
        at = probes.find(b"\x01\x01", max(at + 1, end // _STRIDE))
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then by kind."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    spans = _keyword_spans(data) + _hex_spans(data)
    if spans and len(data) != len(text):
        points, before = {0: 0}, 0
        for at in sorted({edge for _, start, end in spans for edge in (start, end)}):
            points[at] = points[before] + len(data[before:at].decode("utf-8", "surrogatepass"))
            before = at
        spans = [(kind, points[start], points[end]) for kind, start, end in spans]
    order = (*BASE_KINDS, CHECKED_KIND)
    return sorted(spans, key=lambda span: (span[1], order.index(span[0])))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, or run of overlapping secrets, replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


@F.pandas_udf(SPANS_TYPE)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Spans of all secrets in each text; none for null and empty texts."""
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts])


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced; null stays null."""
    return pd.Series([redact(text) for text in texts], dtype=object)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, one row per input row.

    Whole texts are scanned row by row, without a shuffle. Null and empty texts have no spans;
    repeated rows stay; other columns are ignored.
    """
    limit_batches(documents.sparkSession)
    return documents.select("doc_id", secret_spans("text").alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents and columns, with the secrets in ``text`` replaced by a mark."""
    limit_batches(documents.sparkSession)
    return documents.withColumn("text", redacted("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts, positions and a digest of the secrets found in every document."""
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(documents).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
