"""Secrets in texts, judged by how many owners and repositories share them.

A credential that lives in one owner's documents looks live; one that many
owners copied, or that lies in many repositories, is an example from a manual. Both are reported, only the live
ones are removed.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arlake.llm.near_duplicates import likely_in, row_name, text_key
from arlake.session import stored

#: A value seen with so many owners is an example that people copy.
EXAMPLE_OWNERS = 3
#: The same for repositories, since one owner may have several that use a live credential.
EXAMPLE_REPOSITORIES = 10
#: Bits of entropy for each character that a long value without a name or prefix has at least if it is live.
LIVE_ENTROPY = 2.8
MASK = "[removed]"

#: Kinds in the order in which spans of one start are listed.
BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_PLACE = ["doc_id", "text_key", "owner", "repository"]
_SPANS = "array<struct<kind:string,start:int,end:int,secret:bigint,strong:boolean>>"
_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int64()), ("strong", pa.bool_())])


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _strong(kind: str, value: str) -> bool:
    """Whether a value can be a credential: always if its name or prefix says so, else if it looks random.

    Short random hex runs repeat digits by chance. From 32 digits down to 16
    the limit falls to 1.9 bits, which fewer than one in 100,000 of them miss.
    """
    if kind in ("assign", "access"):
        return True
    slack = 0.9 * max(0, 32 - len(value)) / 16 if kind == "hex" else 0.0
    return _entropy(value) >= LIVE_ENTROPY - slack


def _span(kind: str, start: int, end: int, value: str) -> dict:
    return {"kind": kind, "start": start, "end": end, "strong": _strong(kind, value),
            "secret": int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)}


def find_candidates(text: str) -> list[dict]:
    """Spans of one text: assigned passwords and tokens, access keys, hex runs, and other long mixed strings."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [_span("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [_span("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [_span("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = iter(sorted((span["start"], span["end"]) for span in found))
    start, end = next(taken, (len(text), 0))
    reached = 0  # how far the spans go that begin before the string ends
    for m in _LONG.finditer(text):
        while start < m.end():
            reached = max(reached, end)
            start, end = next(taken, (len(text), 0))
        value = m[0]
        mixed = any(c.isdigit() for c in value) and value.upper() != value != value.lower()
        if mixed and reached <= m.start():
            found.append(_span("other", *m.span(), value))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_candidates(text.as_py() or "") for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in _PLACE), pa.array(spans, pa.list_(_SPAN_TYPE))], [*_PLACE, "spans"])


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str | None = None) -> DataFrame:
    """Per document: doc_id, text_key and spans with kind, start, end (code points) and live.

    A span is live if fewer than three owners and fewer than ten repositories
    have its value; hex runs and strings of kind ``other`` must also look
    random. Without a column of repositories each owner has one. Those of kind ``other``
    are listed only when live. NULL and empty texts have no spans. Rows without an owner count as one owner. Each row
    gets a row; columns other than doc_id, text and the owner are not read.
    """
    read = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository or owner).cast("string").alias("repository"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(read.mapInArrow(_scan, f"doc_id {id_type}, text_key bigint, owner string, repository string, spans {_SPANS}"), "secret-candidates")

    found = scanned.select(*_PLACE, F.explode("spans").alias("span")).select("*", F.col("span.secret").alias("secret"))
    # Only values that many share are listed, so a value that a third of all documents hold is joined where its rows lie.
    places = found.groupBy("secret", "owner", "repository").agg(F.count("*").alias("uses"))
    by_owner = places.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    examples = stored(by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
                      .where((F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES))
                      .select("secret", F.lit(True).alias("shared")), "shared-secrets")
    judged = found.join(examples, "secret", "left").withColumn("live", F.col("span.strong") & F.col("shared").isNull()).where(
        (F.col("span.kind") != "other") | F.col("live"))
    order = F.element_at(F.create_map(*(F.lit(x) for i, kind in enumerate((*BASE_KINDS, "other")) for x in (kind, i))), F.col("span.kind"))
    listed = judged.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.array_sort(F.collect_set(
        F.struct("span.start", order.alias("order"), "span.end", "span.kind", "live"))).alias("spans"))
    return scanned.select("doc_id", "text_key").join(
        listed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "text_key", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of them, all spans and the live ones."""
    base = F.filter("spans", lambda s: s.kind != "other")
    return scan_secrets(docs).select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        _joined(F.filter("spans", lambda s: s.live)).alias("live_spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def _mask(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > done:
            if span["start"] >= done:
                out += [text[done:span["start"]], MASK]
            done = span["end"]
    return "".join([*out, text[done:]])


@F.arrow_udf(StringType())
def _masked(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_mask(t, s) if t and s else t for t, s in zip(text.to_pylist(), spans.to_pylist(), strict=True)], pa.string())


def mask_live_secrets(docs: DataFrame, owner: str = "source", repository: str | None = None) -> DataFrame:
    """All documents, with every live secret in their texts replaced by a mark; columns stay as they came.

    Only documents with a live secret, and a few others, are shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    live = stored(scan_secrets(docs, owner, repository).select(
        row_name(F.col("text_key"), id_type).alias("name"), F.filter("spans", lambda s: s.live).alias("live")).where(
        F.size("live") > 0).dropDuplicates(["name"]), "live-secrets")
    rows = docs.select(F.struct("*").alias("row"), row_name(text_key(F.col("text")), id_type).alias("name"))
    masked = likely_in(rows, live, "name").join(live, "name", "left").select(
        F.col("row").withField("text", _masked("row.text", "live")).alias("row"))
    return likely_in(rows, live, "name", "left_anti").select("row").union(masked).select("row.*")
