"""Token counts that merge only what the vocabulary doesn't hold whole."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.byte_bpe import PIECES, REMEMBERED, SHORT_PIECE, ByteBpe, loaded, pieces, read_tokenizer


def whole_tokens(bpe: ByteBpe) -> list[str]:
    """Vocabulary strings that are one piece of text and encode alone as one token.

    A string can be in the vocabulary and still never come out of the merges,
    so each one is encoded once to prove it.
    """
    whole = []
    for string in bpe.strings.values():
        text = string.decode("utf-8", "ignore")
        if text.encode() == string and PIECES.fullmatch(text) and len(bpe.merge(string)) == 1:
            whole.append(text)
    return whole


class _Counts(dict):
    """Tokens by piece: one for whole tokens, worked out by merging for the rest."""

    def __init__(self, bpe: ByteBpe, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.merge = bpe.merge

    def __missing__(self, piece: str) -> int:
        count = len(self.merge(piece.encode()))
        if len(self) < REMEMBERED and len(piece) <= SHORT_PIECE:
            self[piece] = count
        return count


_counts: dict[int, _Counts] = {}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.  A special
    string inside a text counts as one token.  A null or empty text has none.
    """
    source = read_tokenizer(tokenizer_file)
    whole = whole_tokens(ByteBpe(source))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = loaded(source)
        counts = _counts.get(id(bpe))
        if counts is None:
            _counts.clear()
            counts = _counts[id(bpe)] = _Counts(bpe, whole)
        for batch in batches:
            numbers = []
            for text in batch.column(1):
                parts = list(bpe.parts(text.as_py() or ""))
                own = sum(sum(map(counts.__getitem__, pieces(part))) for part, _ in parts)
                numbers.append(own + len(parts) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(numbers, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(task, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
