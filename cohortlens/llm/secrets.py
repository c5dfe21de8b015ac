"""Secrets in text: sure forms, and weak ones that count only beside their other part.

A credential is often split: an access identifier, a secret and the endpoint they
open stand near each other. A weak candidate (a short identifier, a bare random
token, an address) is reported only when the parts that complete it lie within
reach, found by an interval join of the parts of each text.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.rows import key_type, read, texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
WEAK_IDENTIFIER = re.compile(r"A[KS]IA[A-Z0-9]{6,}|(?i:client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._-]{6,}")
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+")
#: In the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")

Span = tuple[int, int]


def _reached(span: Span, others: list[Span], reach: int) -> bool:
    """Whether one of ``others`` (disjoint, in order) lies within reach of the span."""
    at = bisect_left(others, span[0] - reach, key=lambda other: other[1])
    return at < len(others) and others[at][0] <= span[1] + reach


def _without(spans: list[Span], *taken: list[Span]) -> list[Span]:
    return [s for s in spans if not any(_reached(s, other, -1) for other in taken)]


def scan(text: str, reach: int) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by start and then kind."""
    assign = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    hexes = [m.span() for m in HEX.finditer(text)]
    found = {"assign": assign, "access": access, "hex": hexes}
    identifiers = _without([m.span() for m in WEAK_IDENTIFIER.finditer(text)], access, assign)
    if access or identifiers:  # without an identifier nothing weak can be completed
        secrets = _without([m.span() for m in WEAK_SECRET.finditer(text)], assign, access, hexes, identifiers)
        near = lambda span, *parts: any(_reached(span, part, reach) for part in parts)
        found["identifier"] = [s for s in identifiers if near(s, assign, hexes, secrets)]
        found["secret"] = [s for s in secrets if near(s, access, identifiers)]
        found["endpoint"] = [s for s in (m.span() for m in ENDPOINT.finditer(text))
                             if near(s, access, identifiers) and near(s, assign, hexes, secrets)]
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every row.

    ``reach`` is the scope within which parts complete each other. A null or empty
    text has no spans; rows are independent, so repeated rows repeat their result.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in scan(value or "", reach)]
                     for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return texts(docs, key, text).mapInArrow(
        spans, f"doc_id {key_type(docs, key)}, spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the sure kinds, a digest of their places
    and the list of all places."""
    found = find_secrets(read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
