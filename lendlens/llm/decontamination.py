"""Benchmark passages inside documents, found with spaced seeds.

A seed looks at some words in a row and ignores others, so a passage with some
words replaced still gives equal hashes.  Around each hit, document and
benchmark item are compared word by word.  Items too short for that are found
by one hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.word_hashes import NOT_ALPHANUMERIC, PLACES, HashIndex, mix, text_runs, word_hashes

#: Words that count (1) and words that are ignored (0) in each seed.  Wherever the
#: different words of an overlap stand, one of the seeds fits between them.  That
#: needs a look at overlaps of up to 25 words only: of two halves of a longer one,
#: one is an overlap itself.
MASKS = ("1101111", "11101000011", "1110010101")
#: An overlap has at least so many equal words ...
LEAST_EQUAL = 11
#: ... and each different word in it needs so many equal ones (4: at least 80 % are equal).
EQUAL_PER_DIFFERENT = 4
#: Benchmark words that go out to the tasks at once; a longer benchmark takes several scans.
BLOCK_WORDS = 1 << 20


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that count, for each place where the mask fits."""
    n = max(len(words) - len(mask) + 1, 0)
    out = np.full(n, int(mask, 2), np.uint64)
    for k in (k for k in range(len(mask)) if mask[k] == "1"):
        out += words[k : k + n] * PLACES[k]
    return mix(out)


def largest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """First word, number of words and equal words of the stretch with the most equal words.

    Only stretches with enough equal words for their different ones count;
    ``equal`` tells for each word whether it is equal.
    """
    n_before = np.concatenate([[0], np.cumsum(equal)])
    worth = n_before - EQUAL_PER_DIFFERENT * (np.arange(len(n_before)) - n_before)
    # From each place, the last one that is worth no less.
    most_after = np.maximum.accumulate(worth[::-1])
    last = len(equal) - np.searchsorted(most_after, worth)
    first = int((n_before[last] - n_before).argmax())
    inside = first + np.flatnonzero(equal[first : last[first]])
    return (int(inside[0]), int(inside[-1] - inside[0] + 1), len(inside)) if len(inside) else (0, 0, 0)


class Passages:
    """Benchmark items with an index of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        runs = [word_hashes(data, offsets, NOT_ALPHANUMERIC) for _, data, offsets in text_runs(texts)]
        self.words = np.concatenate([words for words, _ in runs])
        self.ends = np.cumsum(np.concatenate([np.diff(before) for _, before in runs]))
        self.seeds = [HashIndex(masked_hashes(self.words, mask)) for mask in MASKS]
        #: For each number of words below LEAST_EQUAL: a mask of that length, the items, and an index of them.
        self.short = []
        sizes = np.diff(self.ends, prepend=0)
        for size in np.unique(sizes[(sizes > 0) & (sizes < LEAST_EQUAL)]):
            mask, short = "1" * int(size), np.flatnonzero(sizes == size)
            self.short.append((mask, short, HashIndex(masked_hashes(self.words, mask)[self.ends[short] - size])))

    def overlaps(self, words: np.ndarray, before: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first word, number of words and equal words of the best overlap of each text and item."""
        pairs = [seeds.find(masked_hashes(words, mask)) for seeds, mask in zip(self.seeds, MASKS)]
        spans = np.repeat([len(mask) for mask in MASKS], [len(here) for here, _ in pairs])
        here, there = (np.concatenate(side) for side in zip(*pairs))
        text, item = np.searchsorted(before, here, "right") - 1, np.searchsorted(self.ends, there, "right")
        inside = (here + spans <= before[text + 1]) & (there + spans <= self.ends[item])
        alignments = np.unique(np.stack([text, item, here - there], axis=1)[inside], axis=0)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in alignments.tolist():
            start = max(before[text], (self.ends[item - 1] if item else 0) + shift)
            end = min(before[text + 1], self.ends[item] + shift)
            first, n_words, n_equal = largest_overlap(words[start:end] == self.words[start - shift : end - shift])
            if n_equal >= LEAST_EQUAL and n_equal > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = (int(start + first - before[text]), n_words, n_equal)
        return [(*pair, *found) for pair, found in best.items()] + self._short_copies(words, before)

    def _short_copies(self, words: np.ndarray, before: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The same for the first whole copy of each item of fewer than ``LEAST_EQUAL`` words."""
        found = []
        for mask, short, index in self.short:
            here, there = index.find(masked_hashes(words, mask))
            text = np.searchsorted(before, here, "right") - 1
            copies = np.stack([text, short[there], here - before[text]], axis=1)[here + len(mask) <= before[text + 1]]
            firsts = np.unique(copies[:, :2], axis=0, return_index=True)[1]
            found += [(*copy, len(mask), len(mask)) for copy in copies[firsts].tolist()]
        return found


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in parts of bounded size, read one partition at a time."""
    items, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    for row in rows.toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1]) // 4
        if size >= BLOCK_WORDS:
            yield Passages(items)
            items, size = [], 0
    if items:
        yield Passages(items)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; all texts are compared whole, words being runs of letters and
    digits in any case.  Returns ``doc_id``, ``item_id``, ``first_word`` (where
    the largest overlap starts in the document), ``n_words`` and ``n_equal``.

    An item of fewer than eleven words, even of one, is found where a document
    holds all of it unchanged.  Null and empty items and texts match nothing.
    Repeated rows are reported once for each.  Every document is scanned where
    it lies; nothing is shuffled.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    names = [part.split()[0] for part in schema.split(", ")]
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def scan(passages: Passages) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column(0), []
                for row, data, offsets in text_runs(batch.column(1)):
                    words, before = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                    for text, item, *overlap in passages.overlaps(words, before):
                        found.append((ids[row + text].as_py(), passages.ids[item], *overlap))
                columns = [pa.array([x[k] for x in found], pa.int64()) for k in range(5)]
                yield pa.RecordBatch.from_arrays(columns, names)

        return docs.mapInArrow(task, schema)

    scans = [scan(passages) for passages in _blocks(benchmark)]
    return reduce(DataFrame.union, scans) if scans else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with their columns as they are."""
    column = docs.columns.index("text")

    def clean(docs: DataFrame, passages: Passages) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for row, data, offsets in text_runs(batch.column(column)):
                    words, before = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                    keep[[row + text for text, *_ in passages.overlaps(words, before)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(task, docs.schema)

    return reduce(clean, _blocks(benchmark), docs)
