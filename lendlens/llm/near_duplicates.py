"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Texts are lower-cased (A-Z) and cut at ASCII white space; a document's set
holds its distinct runs of words.  Two permutations make all signature values:
the first deals the shingles to places, the second is read at those places,
shifted by one more for each value.

Work stays near the number of documents however large a group of copies is:

* documents with equal sets are represented by the smallest id among them;
* shingles that no other candidate has bound the similarity a document can
  reach, which drops most texts that merely share a passage;
* in each bucket every text is first compared with one centre, the text with
  the fewest such shingles.  Two further texts can only be alike if they differ
  from the centre in the same rare ways; only pairs still apart that do are
  compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens import workspace
from lendlens.llm.word_hashes import WHITE_SPACE, mix, shingle_hashes, text_runs, word_hashes
from lendlens.operators.components import components, written

#: Shingles are dealt to this many places (a power of two) before permuting.
PLACES = 1 << 20
#: Share of the pairs just alike enough for a link whose bands may all differ; more alike ones are missed less.
MISSED = 4e-5
#: A band has at most so many values of the signature.
MOST_ROWS = 8


def band_sizes(percent: int) -> tuple[int, int]:
    """Number of bands, and of signature values in each, for links from ``percent`` % on.

    One band is equal for a quarter or more of the pairs at that similarity, so
    a few dozen bands do for any percentage.
    """
    alike = min(percent, 99) / 100
    rows = min(max(int(math.log(1 / 4) / math.log(alike)), 1), MOST_ROWS)
    return math.ceil(math.log(MISSED) / math.log(1 - alike**rows)), rows


@cache
def _permutations(n_values: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and at each place the second one shifted by 0, 1, 2, ..."""
    random = np.random.Generator(np.random.PCG64(8731))
    first, second = (random.permutation(PLACES).astype(np.int32) for _ in range(2))
    second = np.concatenate([second, second[:n_values]])
    return first, np.lib.stride_tricks.sliding_window_view(second, n_values)


def signature(shingles: np.ndarray, n_values: int) -> np.ndarray:
    """Minima of the shingles' places under each of ``n_values`` shifts of the second permutation."""
    first, shifted = _permutations(n_values)
    places = first[(shingles >> np.uint64(44)).astype(np.int64)]
    parts = [shifted[places[k : k + 4096]].min(axis=0) for k in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def _band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    rows = signatures.reshape(len(signatures), n_bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k] + np.uint64(1))
    return keys.view(np.int64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_runs(column):
        words, before = word_hashes(data, offsets, WHITE_SPACE)
        for a, b in zip(before[:-1], before[1:]):
            yield np.unique(shingle_hashes(words[a:b], size))


def fingerprints(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit key of the set, and its band keys."""
    n_bands, n_rows = band_sizes(percent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima = [], [], []
            for found in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(found))
                keys.append((found.sum(dtype=np.uint64), mix(found ^ np.uint64(977)).sum(dtype=np.uint64)))
                if len(found):
                    minima.append(signature(found, n_bands * n_rows))
            bands = _band_keys(np.array(minima), n_bands).ravel() if minima else np.empty(0, np.int64)
            ends = np.cumsum([0, *(n_bands * (n > 0) for n in sizes)], dtype=np.int32)
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[:, 0]),
                    pa.array(keys[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands)),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, schema)


#: Members compared with one copy of their group's centre.
MEMBERS_PER_CENTRE = 256
#: Shingle hashes a task gathers before it passes rows on.
HELD_SHINGLES = 1 << 20


def compared(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``), compared on their full shingle sets.

    Adds the sizes ``n_a`` and ``n_b`` of the sets, the shingles ``differ`` that
    only one of them has, and whether they are alike enough to be ``linked``.

    Each centre ``a`` travels once for every few hundred of its partners, so a
    popular centre is spread over tasks, and a task holds one centre at a time.
    """
    # Written first, so that Spark knows how few they are and need not gather a popular centre's pairs to join them.
    popular = pairs.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > MEMBERS_PER_CENTRE)
    salts = F.ceil(F.coalesce("n", F.lit(1)) / MEMBERS_PER_CENTRE)
    salted = pairs.join(written(popular, "popular-centres"), "a", "left")
    salted = salted.select("a", F.pmod(F.xxhash64("b"), salts).alias("salt"), F.col("b").alias("doc_id"))
    centres = salted.select("a", "salt", F.col("a").alias("doc_id")).distinct()
    rows = salted.union(centres).join(texts, "doc_id").select("a", "salt", "doc_id", "text")
    rows = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("doc_id") != F.col("a"))

    def gathered(found: list[tuple]) -> pa.RecordBatch:
        a, b, n_a, n_b, differ = zip(*found) if found else [()] * 5
        ends = np.cumsum([0, *map(len, differ)], dtype=np.int32)
        shared = (np.array(n_a, np.int64) + np.array(n_b, np.int64) - np.diff(ends)) // 2
        linked = 100 * shared >= percent * (np.diff(ends) + shared)
        shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *differ])))
        columns = [pa.array(x, pa.int64()) for x in (a, b, n_a, n_b)]
        return pa.RecordBatch.from_arrays([*columns, shingles, pa.array(linked)], ["a", "b", "n_a", "n_b", "differ", "linked"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, centre, found, held = None, [], [], 0
        for batch in batches:
            a, salt, doc = (batch.column(k).to_pylist() for k in range(3))
            for k, own in enumerate(shingle_sets(batch.column(3), shingle_words)):
                if (a[k], salt[k]) != group:
                    group, centre = (a[k], salt[k]), []
                if doc[k] == a[k]:
                    if not any(np.array_equal(own, other) for other in centre):
                        centre.append(own)
                    continue
                for other in centre:
                    differ = np.setxor1d(own, other, assume_unique=True).view(np.int64)
                    found.append((a[k], doc[k], len(other), len(own), differ))
                    held += len(differ)
                if held >= HELD_SHINGLES:
                    yield gathered(found)
                    found, held = [], 0
        yield gathered(found)

    return rows.mapInArrow(task, "a long, b long, n_a long, n_b long, differ array<long>, linked boolean")


def pairs_apart(tested: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of members of one centre that may be linked, but aren't yet in one component.

    ``tested`` holds the members ``b`` of each centre ``a`` as ``compared`` gives
    them, ``joined`` the component of each linked id.

    What two members share shows in how they differ from their centre.  With d
    and e shingles that differ, o of them the same ones, the two sets differ by
    d + e - 2o.  So a link needs (100 + percent) * (d + e - 2o) to be at most
    (100 - percent) times the sum of their sizes, or, with the excess
    x = (100 + percent) * d - (100 - percent) * size of each member, an o of at
    least (x + y) / 2 / (100 + percent).  Where that needs no o at all, both are
    linked to the centre itself.

    Two lists that must share o entries share one among the first
    length - o + 1 of each, in any common order.  In order of how many members
    have an entry, those first ones are mostly a member's own changes.  So few
    members meet that aren't alike, also where thousands vary one text.
    """
    size = F.lit(100 - percent)
    excess = (100 + percent) * F.size("differ") - size * F.col("n_b")
    members = tested.select("a", "b", "n_a", F.size("differ").alias("n"), excess.alias("excess"), "linked", "differ")
    # Members linked to the centre are in its component; without others there is no pair.
    mixed = members.groupBy("a").agg(F.count("*").alias("all"), F.count_if("linked").alias("near")).where("all > 1 and near < all")
    members = members.join(written(mixed.select("a"), "mixed-centres"), "a").withColumn("variant", F.xxhash64("differ"))

    # The least excess of a partner that isn't linked to the centre, and of any partner at all.
    other = F.greatest("excess", size * F.col("n_a") + 1)
    fewest = F.ceil((F.col("excess") + other) / (2 * (100 + percent)))
    fewest_after = F.greatest(F.ceil((F.col("excess") - size * F.col("n_a")) / 200), F.lit(1))
    members = members.withColumns({"early": F.col("n") - fewest + 1, "late": F.col("n") - fewest_after + 1})
    members = written(members, "centre-members")

    entries = members.select("a", "b", "variant", F.explode("differ").alias("entry"))
    common = entries.groupBy("a", "entry").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = entries.join(common, ["a", "entry"]).groupBy("a", "b", "variant")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("holders", "entry"))).alias("entries"))
    # Entries that nobody else has come first; they only take up places.
    ranked = ranked.join(members.drop("differ"), ["a", "b", "variant"]).withColumn("alone", F.col("n") - F.size("entries"))
    ranked = ranked.join(joined.withColumnRenamed("id", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))

    def first(places: str) -> DataFrame:
        own = F.slice("entries", F.lit(1), F.greatest(F.col(places) - F.col("alone"), F.lit(0)).cast("int"))
        return ranked.select("a", "b", "component", "excess", F.explode(own.entry).alias("entry"))

    x, y = first("early").alias("x"), first("late").alias("y")
    same = (F.col("x.a") == F.col("y.a")) & (F.col("x.entry") == F.col("y.entry"))
    after = F.struct("x.excess", "x.b") < F.struct("y.excess", "y.b")
    pairs = x.join(y, same & after & (F.col("x.component") != F.col("y.component")))
    return pairs.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def unique_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """How many shingles each text has that no other of the texts has."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first in range(0, len(ids), 64):
                sets = list(shingle_sets(batch.column(1).slice(first, 64), shingle_words))
                owners = np.repeat(ids[first : first + 64], [len(x) for x in sets])
                shingles = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(shingles)], ["doc_id", "shingle"])

    owned = texts.mapInArrow(task, "doc_id long, shingle long").groupBy("shingle")
    owned = owned.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    return owned.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("own"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets at least ``percent`` % alike (Jaccard).

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest ``doc_id`` reachable over links) and ``kept`` (whether the
    document is that one) for each row of ``docs`` (``doc_id``, ``text``).

    A text with fewer words than a shingle is one shingle.  A null, empty or
    blank text has no shingle and is linked with nothing.  Rows that repeat a
    ``doc_id`` are one document: they get the same group.  A row without
    ``doc_id`` is compared with nothing and kept, with a null group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = written(fingerprints(docs, shingle_words, percent), "fingerprints")
    known = prints.where("n_shingles > 0 and doc_id is not null")
    sets = known.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("doc_id"))

    bands = known.join(sets, ["key_a", "key_b", "doc_id"]).select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = written(bands.join(shared.select("band"), "band"), "band-members")
    texts = written(docs.join(members.select("doc_id").distinct(), "doc_id"), "candidate-texts")

    own = unique_shingles(texts, shingle_words)
    members = members.join(own, "doc_id", "left").na.fill(0, ["own"])
    members = members.where(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles"))
    centres = members.groupBy("band").agg(F.min(F.struct("own", "doc_id", "n_shingles")).alias("centre"))
    members = written(members.join(centres, "band"), "band-members")

    rest = members.where("doc_id != centre.doc_id").withColumn("centre", F.col("centre.doc_id"))
    pairs = written(rest.select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    tested = written(compared(pairs, texts, shingle_words, percent), "compared-pairs")
    joined = components(tested.where("linked"))

    pairs = written(pairs_apart(tested, joined, percent), "pairs")
    more = compared(pairs, texts, shingle_words, percent).where("linked").select("a", "b")

    joined = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    groups = sets.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    groups = groups.select("key_a", "key_b", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return prints.drop("bands").join(groups, ["key_a", "key_b"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
