"""Credentials in texts, told apart from examples by who else has them.

Patterns find candidates.  Over the whole corpus, each candidate value is
counted by distinct repositories and owners: a value that many owners share is
a copied example, one that a single owner has looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.spans import without_overlaps
from lendlens.operators.components import written

#: A value that so many owners have is an example.
EXAMPLE_OWNERS = 3
#: What stands in for a masked credential.
MASK = "[credential]"

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs that may be keys in other alphabets.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])")
#: Kinds in the order in which spans with one start are listed; the last is the scan's own.
KINDS = ("assign", "access", "hex", "opaque")

#: Place in KINDS, where the whole match and its value lie, and a digest of the value.
_SPAN = pa.struct(
    [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64()), ("digest", pa.string())]
)
FOUND = pa.schema(
    [("doc_id", pa.int64()), ("text_key", pa.string()), ("repository", pa.string()), ("owner", pa.string())]
    + [("spans", pa.list_(_SPAN))]
)


def candidates(text: str) -> list[dict]:
    """The candidates of one text in order, in code points."""
    found = [(x.start(), 0, x.end(), x.start(1)) for x in _ASSIGN.finditer(text) if len(x[1]) >= 6]
    found += [(x.start(), 1, x.end(), x.start()) for x in _ACCESS.finditer(text) if len(x[0]) >= 20]
    found += [(x.start(), 2, x.end(), x.start()) for x in _HEX.finditer(text)]
    keys = (x for x in _OPAQUE.finditer(text) if all(re.search(kind, x[0]) for kind in ("[a-z]", "[A-Z]", "[0-9]")))
    opaque = without_overlaps([(3, *x.span()) for x in keys], [(kind, start, end) for start, kind, end, _ in found])
    found += [(start, kind, end, start) for kind, start, end in opaque]
    return [
        {"start": a, "kind": kind, "end": b, "value": v, "digest": hashlib.sha256(text[v:b].encode()).hexdigest()}
        for a, kind, b, v in sorted(found)
    ]


def find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per document: id, key of its text, repository, owner and candidate spans."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [candidates(text.as_py()) for text in batch.column(4)]
            columns = [*batch.columns[:4], pa.array(spans, pa.list_(_SPAN))]
            yield pa.RecordBatch.from_arrays([x.cast(y.type) for x, y in zip(columns, FOUND)], schema=FOUND)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = [F.col(f"`{name}`").cast("string") for name in (repository, owner)]
    columns = [F.col("doc_id").cast("long"), F.md5(text), *place, text]
    rows = docs.select(*(column.alias(name) for column, name in zip(columns, [*FOUND.names[:4], "text"])))
    return rows.mapInArrow(task, from_arrow_schema(FOUND))


def judged_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``find_candidates`` with ``live`` on each span: whether few owners have its value.

    Owners are counted from one row per value and owner, so a value that a
    third of the corpus holds is summed up before it is shuffled.  A repository
    of unknown owner counts as one of its own.
    """
    found = find_candidates(docs, repository, owner).withColumn("row", F.monotonically_increasing_id())
    found = written(found, "secret-candidates")
    spans = found.where(F.size("spans") > 0).withColumn("span", F.explode("spans")).withColumn("digest", F.col("span.digest"))
    holder = F.struct(F.isnull("owner").alias("unknown"), F.coalesce("owner", "repository").alias("name"))
    held = spans.select("digest", holder.alias("holder")).where("holder.name is not null").distinct()
    held = held.groupBy("digest").agg(F.count("*").alias("owners"))
    examples = held.where(F.col("owners") >= EXAMPLE_OWNERS)

    spans = spans.join(examples, "digest", "left")
    span = F.struct("span.start", "span.kind", "span.end", "span.value", F.isnull("owners").alias("live"))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return found.drop("spans").join(spans, "row", "left").drop("row")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Credentials in each whole text of ``docs``.

    ``repository`` and ``owner`` name the columns that say where a text lies
    and whose it is.  Returns ``doc_id``, ``n_assign``, ``n_access`` and
    ``n_hex`` (assignments, access keys and long hexadecimal runs),
    ``base_sha256`` (digest of their spans), ``spans`` (theirs, and opaque keys
    that look live; kind:start:end in code points, joined by commas) and
    ``n_live`` (spans whose value is no widely copied example).  A null or
    empty text has none.
    """
    rows = judged_secrets(docs, repository, owner)
    spans = F.coalesce("spans", F.array().cast(rows.schema["spans"].dataType))
    rows = rows.select("doc_id", F.filter(spans, lambda x: (x["kind"] < 3) | x["live"]).alias("spans"))
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"]))
        return F.array_join(named, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id",
        *(count(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def mask_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with the values of live-looking credentials in ``text`` masked.

    Examples that many owners share stay, and so do all other columns and rows.
    """
    live = judged_secrets(docs, repository, owner).select(
        "text_key", F.filter("spans", lambda x: x["live"]).alias("live_spans")
    )
    # Written first, so that Spark knows how few they are and need not move the texts to them.
    live = written(live.where(F.size("live_spans") > 0).dropDuplicates(["text_key"]), "live-secrets")
    text = F.col("row.text")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("place"))

    def masked(sofar: Column, span: Column) -> Column:
        between = F.substr(text, sofar["place"] + 1, span["value"] - sofar["place"])
        return F.when(span["value"] < sofar["place"], sofar).otherwise(
            F.struct(F.concat(sofar["text"], between, F.lit(MASK)).alias("text"), span["end"].alias("place"))
        )

    whole = F.aggregate("live_spans", start, masked, lambda end: F.concat(end["text"], F.substr(text, end["place"] + 1)))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(live, F.md5(F.coalesce(text.cast("string"), F.lit(""))) == F.col("text_key"), "left")
    changed = F.when(F.isnull("live_spans"), text).otherwise(whole).alias("text")
    return rows.select(*(changed if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
