"""Spelling variants of a corpus's words: all words one letter apart, and the form each most likely stands for.

Every distinct beginning of a word is a node of a trie, every distinct ending a
node of the trie of reversed words, and both are numbered.  A pair of numbers
then says "this beginning, then this ending".  Two words that pair the same
nodes around a skipped letter differ in that letter; a word that pairs them
without a gap is a word of the first kind with a letter deleted.  So equality
of integer pairs finds each near word exactly, without comparing texts.

All distinct words that share a pair differ in a single letter of it, so a
group never holds more words than the alphabet has letters, plus one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.components import written

#: Runs of letters: basic Latin ones and U+00C0 to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Upper-case letters that are folded.
LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}
#: Different words a task counts before it passes their counts on.
HELD_WORDS = 1 << 18
#: Words in a bucket of a trie, and the most buckets.
BUCKET_WORDS, MOST_BUCKETS = 20_000, 4096
#: Bounds between buckets are cut to this length.
BOUND_LETTERS = 24


def word_counts(docs: DataFrame, letters: int, least: int) -> DataFrame:
    """``word`` and number of occurrences ``n`` over all whole texts, for words of enough ``letters`` seen often enough."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for run, n in runs.items():
                if len(run) >= letters:
                    words[run.lower() if run.isascii() else run.translate(LOWER)] += n
            runs.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                runs.update(LETTERS.findall(text.as_py() or ""))
                if len(runs) >= HELD_WORDS:
                    yield counted()
        yield counted()

    found = docs.select(F.col("text").cast("string")).mapInArrow(task, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def numbered(words: DataFrame, text: str, nodes: str, place: str) -> DataFrame:
    """``words`` with the trie nodes of all beginnings of the column ``text``, and the word's place in its order.

    Words are dealt to buckets of neighbouring words and read in order there, so
    that each beginning not shared with the word before is a new node.  Only
    beginnings of the bounds between buckets can lie in several buckets; every
    task numbers those alike.
    """
    n_words = words.count()
    n_buckets = min(n_words // BUCKET_WORDS + 1, MOST_BUCKETS)
    share = min(1.0, 32 * n_buckets / max(n_words, 1))
    sample = sorted(x[0][:BOUND_LETTERS] for x in words.select(text).sample(share, seed=1).collect()) if n_buckets > 1 else []
    bounds = sorted({sample[k * len(sample) // n_buckets] for k in range(1, n_buckets)} if sample else ())
    shared = {start: k for k, start in enumerate(sorted({"", *(bound[:k] for bound in bounds for k in range(len(bound)))}))}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text)
        for batch in batches:
            buckets = [bisect_right(bounds, word) for word in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.int64())], [*names, "bucket"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, bucket, before, own, new, rank = names.index(text), None, "", [0], 0, 0
        for batch in batches:
            found, places = [], []
            for word, its_bucket in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                if its_bucket != bucket:
                    bucket, before, own, new, rank = its_bucket, "", [0], (its_bucket + 1) << 40, its_bucket << 40
                own = own[: len(commonprefix((before, word))) + 1]
                for k in range(len(own), len(word) + 1):
                    node = shared.get(word[:k]) if k < BOUND_LETTERS else None
                    if node is None:
                        node, new = new, new + 1
                    own.append(node)
                found.append(own)
                places.append(rank)
                before, rank = word, rank + 1
            arrays = [*batch.columns[:-1], pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*names, nodes, place])

    names, schema = words.columns, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in words.schema)
    dealt = words.mapInArrow(deal, f"{schema}, bucket long").repartition(n_buckets, "bucket").sortWithinPartitions("bucket", text)
    return dealt.mapInArrow(number, f"{schema}, {nodes} array<long>, {place} long")


def near_words(words: DataFrame) -> DataFrame:
    """Per ``place`` of a word with near words: their number ``n_near``, and ``best``, the most frequent one.

    ``words`` has ``place``, ``n`` and the nodes ``ahead`` and ``back``.  ``best``
    holds that word's ``n`` and its place, negated so that ties go to the first.
    """
    # A letter equal to the one before it is no new letter to delete: the same word would result.
    new = "k = 0 or substring(word, k, 1) != substring(word, k + 1, 1)"
    skipped = f"transform(sequence(0, length(word) - 1), k -> struct(ahead[k] as a, back[length(word) - 1 - k] as b, false as whole, {new} as new))"
    whole = "transform(sequence(0, length(word)), k -> struct(ahead[k] as a, back[length(word) - k] as b, true as whole, false as new))"
    pairs = words.select(F.struct("n", (-F.col("place")).alias("place")).alias("word"), F.expr(f"inline(concat({skipped}, {whole}))"))
    groups = pairs.groupBy("a", "b").agg(F.collect_list(F.struct("word", "whole", "new")).alias("all")).where("size(all) > 1")
    groups = groups.select(
        "all",
        F.expr("get(filter(all, x -> x.whole), 0).word").alias("short"),
        F.expr("sort_array(transform(filter(all, x -> not x.whole), x -> x.word), false)").alias("long"),
        F.expr("sort_array(transform(filter(all, x -> x.new), x -> x.word), false)").alias("longer"),
    )
    each = groups.select("short", "long", "longer", F.expr("inline(all)"))
    other = F.expr("if(get(long, 0) = word, get(long, 1), get(long, 0))")
    near = each.select(
        (-F.col("word.place")).alias("place"),
        F.expr("if(whole, size(longer), size(long) - 1 + int(new and short is not null))").cast("long").alias("near"),
        F.expr("if(whole, get(longer, 0), null)").alias("added"),
        F.when(~F.col("whole"), other).alias("replaced"),
        F.expr("if(new, short, null)").alias("deleted"),
    ).where("near > 0")
    best = F.max(F.greatest("added", "replaced", "deleted"))
    return near.groupBy("place").agg(F.sum("near").alias("n_near"), best.alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``place`` and ``last``: where following each word's ``form`` ends.

    Each pass doubles the steps taken.  Forms at least double in frequency, so a
    few passes do.
    """
    ways = written(forms.select("place", F.col("form").alias("last")), "word-forms")
    while True:
        onward = ways.select(F.col("place").alias("last"), F.col("last").alias("next"))
        further = ways.join(onward, "last", "left")
        further = written(further.select("place", F.coalesce("next", "last").alias("last"), F.col("next").isNotNull().alias("moved")), "word-forms")
        ways = further.drop("moved")
        if further.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Words of whole texts, their near words, and the form each is a variant of.

    A word is a run of Latin letters with A-Z lower-cased, of ``letters`` code
    points or more, that occurs ``least`` times or more.  Words are near if one
    inserted, deleted or replaced code point makes one the other.  A word's form
    is its most frequent near word (ties: the first in code-point order), if
    that is at least ``ratio`` times as frequent.

    Returns ``word``, ``form`` (null if none), ``root`` (where following forms
    ends; the word itself if it has none), ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n`` (the form's occurrences).  Null and empty texts hold no
    word; repeated rows count each time.
    """
    words = written(word_counts(docs, letters, least), "words")
    words = written(numbered(words, "word", "ahead", "place").withColumn("reversed", F.reverse("word")), "word-nodes")
    nodes = numbered(words, "reversed", "back", "place_back").select("word", "n", "place", "ahead", "back")
    near = written(near_words(nodes), "near-words")

    known = words.select("word", "n", "place").join(near, "place", "left")
    known = known.withColumn("form", F.expr(f"if(best.n >= {ratio} * n, -best.place, null)"))
    known = written(known.select("word", "n", "place", "n_near", "form"), "word-variants")
    varied = known.where("form is not null")
    names = known.select("place", "word", "n")
    ends = varied.join(last_forms(varied), "place").select("word", "n", "n_near", "form", "last")
    ends = ends.join(names.toDF("form", "form_word", "form_n"), "form").join(names.toDF("last", "root", "root_n"), "last")
    plain = known.where("form is null").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", F.lit(None).cast("long").alias("form_n"))
    found = plain.union(ends.select("word", "form_word", "root", "n", "n_near", "form_n"))
    return found.na.fill({"n_near": 0})
