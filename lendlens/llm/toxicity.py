"""Toxicity scores from confirmed toxic examples and unlabelled text.

A logistic model over the words of a text is trained with the non-negative
positive-unlabelled risk: unlabelled text stands for the negatives after the
share of toxic text in it (the class prior) is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.word_hashes import NOT_ALPHANUMERIC, HashIndex, text_runs, word_hashes

#: Confirmed toxic and unlabelled documents to train on, at most so many of each.
TRAINING_ROWS = 4000
#: A word counts as a feature when so many toxic training documents have it.
LEAST_DOCUMENTS = 5
#: ... and more of them than of other texts, by so many standard errors.
LEAST_LEAD = 5
#: Scores from here on are predicted toxic.
THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


class ToxicWords:
    """Words with weights; a text's score depends on which of them it has."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.index, self.weights, self.bias = HashIndex(words), weights, bias

    def scores(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        place, word = self.index.find(words)
        text = np.searchsorted(before, place, "right") - 1
        text, word = np.unique(np.stack([text, word]), axis=1)
        sums = np.bincount(text, self.weights[word], len(before) - 1) + self.bias
        return 1 / (1 + np.exp(-sums))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400) -> ToxicWords:
    """Minimize prior * R(toxic as 1) + max(0, R(unlabelled as 0) - prior * R(toxic as 0)).

    ``toxic`` and ``unlabelled`` hold the distinct word hashes of each text.
    While the second part is negative, its gradient is followed upwards.
    Weights are shrunk towards 0, so that only words that tell remain.
    """
    empty = np.empty(0, np.uint64)
    words, n = np.unique(np.concatenate([empty, *toxic]), return_counts=True)
    share = n / max(len(toxic), 1)
    usual = np.zeros(len(words))
    place, times = np.unique(HashIndex(words).find(np.concatenate([empty, *unlabelled]))[1], return_counts=True)
    usual[place] = times / max(len(unlabelled), 1)
    error = np.sqrt((usual + 1 / max(len(unlabelled), 1)) / max(len(toxic), 1))
    words = words[(n >= LEAST_DOCUMENTS) & (share - usual > LEAST_LEAD * error)]
    index = HashIndex(words)

    def table(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        place, word = index.find(np.concatenate([empty, *texts]))
        return np.repeat(np.arange(len(texts)), [len(x) for x in texts])[place], word, max(len(texts), 1)

    sets = (table(toxic), table(unlabelled))
    weights, bias = np.zeros(len(words)), float(np.log(prior / (1 - prior)))
    slope, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        sums = [np.bincount(row, weights[word], n) + bias for row, word, n in sets]
        odds = [1 / (1 + np.exp(-x)) for x in sums]
        negative = np.logaddexp(0, sums[1]).mean() - prior * np.logaddexp(0, sums[0]).mean()
        if negative >= 0:
            parts = (prior * (odds[0] - 1) - prior * odds[0], odds[1])
        else:
            parts = (prior * odds[0], -odds[1])
        gradient = np.zeros(len(words) + 1)
        for (row, word, n), part in zip(sets, parts):
            gradient[:-1] += np.bincount(word, part[row] / n, len(words))
            gradient[-1] += part.sum() / n
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        change = rate * slope / (1 - 0.9**step)
        shrunk = np.maximum(np.abs(weights - change[:-1]) - rate[:-1] * 5e-5, 0)
        weights, bias = np.sign(weights - change[:-1]) * shrunk, bias - change[-1]
    used = weights != 0
    return ToxicWords(words[used], weights[used], bias)


def _distinct_words(docs: DataFrame) -> list[np.ndarray]:
    """The distinct word hashes of each of a bounded number of documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_runs(batch.column(0)):
                words, before = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                found += [np.unique(words[a:b]).view(np.int64) for a, b in zip(before, before[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["words"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(task, "words array<long>").collect()
    return [np.array(row.words, np.int64).view(np.uint64) for row in rows]


def train(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Fit the model on labels that aren't held out and on unlabelled text.

    Both samples are bounded by ``TRAINING_ROWS`` and picked by a hash of the
    id.  The class prior is the share of toxic documents among the labels.
    """

    def sample(ids: DataFrame) -> list[np.ndarray]:
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
        return _distinct_words(docs.join(F.broadcast(ids), "doc_id"))

    known = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = sample(known.where("toxic = 1").select("doc_id"))
    return fit(toxic, sample(docs.select("doc_id").where(~held_out(F.col("doc_id")))), min(max(prior, 0.01), 0.5))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each whole text of ``docs``; the text is all that a score depends on.

    Returns ``doc_id``, ``held_out`` (its label was kept from training),
    ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on).  A null or
    empty text gets the score of a text without any telling word.  Without
    toxic labels every text gets that score.
    """
    model = train(docs, labels)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for _, data, offsets in text_runs(batch.column(1)):
                scores.append(model.scores(*word_hashes(data, offsets, NOT_ALPHANUMERIC)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, "doc_id long, score double")
    return rows.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
