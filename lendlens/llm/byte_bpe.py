"""Byte-level BPE: encoding with a priority queue of merges, and decoding.

The vocabulary is a tokenizer file of the ``tokenizers`` library with a plain
byte-level BPE model.  The driver reads it and sends its text with the tasks.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: How byte-level BPE cuts a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@cache
def _odd_letters() -> tuple[re.Pattern, re.Pattern]:
    """Characters that ``regex`` takes for letters or numbers and the tokenizer library doesn't.

    The first pattern finds where such characters can begin at all, fast.
    """
    split, odd = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str, []
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    for kind, before in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        odd += [c for c in regex.findall(kind, unassigned) if len(split(before + c)) > 1]
    runs: list[list[str]] = []
    for c in sorted(odd):
        if runs and ord(c) == ord(runs[-1][1]) + 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    if not runs:
        return re.compile("(?!)"), re.compile("(?!)")
    return re.compile(f"[{runs[0][0]}-\U0010ffff]"), re.compile(f"[{''.join(f'{a}-{b}' for a, b in runs)}]")


def pieces(text: str) -> list[str]:
    """``text`` cut where byte-level BPE cuts it before merging."""
    possible, odd = _odd_letters()
    if text.isascii() or not possible.search(text) or not odd.search(text):
        return PIECES.findall(text)
    return [text[x.start() : x.end()] for x in PIECES.finditer(odd.sub("\u2022", text))]


#: Pieces whose encoding a Python worker remembers.
REMEMBERED = 400_000
#: Longer pieces are seldom seen again, and would fill the memory.
SHORT_PIECE = 64


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, to the byte.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Vocabulary, merges and special strings of one tokenizer file."""

    def __init__(self, source: str):
        parts = json.loads(source)
        model, cut = parts["model"], parts["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
        if not plain or parts["normalizer"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        as_bytes = {word: bytes(letters[c] for c in word) for word in model["vocab"]}
        self.strings = {number: as_bytes[word] for word, number in model["vocab"].items()}
        self.byte_ids = [0] * 256
        for number, word in self.strings.items():
            if len(word) == 1:
                self.byte_ids[word[0]] = number
        vocab = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.special = special
        self.strings |= {number: text.encode() for text, number in special.items()}
        self.by_id = [self.strings.get(k, b"") for k in range(max(self.strings) + 1)]
        longest_first = sorted(special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, longest_first))) if special else None

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: apply the lowest-ranked merge, leftmost first, until none is left."""
        ids, merges = list(map(self.byte_ids.__getitem__, piece)), self.merges
        n = len(ids)
        before, after = list(range(-1, n)), list(range(1, n + 2))
        queue = [(merges[pair][0], k, pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, k, pair = heappop(queue)
            right = after[k]
            if right >= n or (ids[k], ids[right]) != pair:
                continue  # a neighbour has been merged since
            ids[k], ids[right] = merges[pair][1], -1
            after[k] = end = after[right]
            before[end] = k
            for left, other in ((before[k], k), (k, end)):
                if left >= 0 and other < n and (pair := (ids[left], ids[other])) in merges:
                    heappush(queue, (merges[pair][0], left, pair))
        return [x for x in ids if x >= 0]

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text between special strings, and the id of the special string after each part."""
        start = 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            yield text[start : found.start()], self.special[found[0]]
            start = found.end()
        yield text[start:], None

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.by_id.__getitem__, ids)).decode("utf-8", "replace")


class _Encoded(dict):
    """Token ids by piece as the bytes of 32-bit integers, worked out when first asked for."""

    def __init__(self, bpe: ByteBpe):
        self.merge = bpe.merge

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), np.int32).tobytes()
        if len(self) < REMEMBERED and len(piece) <= SHORT_PIECE:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def loaded(source: str) -> tuple[ByteBpe, _Encoded]:
    bpe = ByteBpe(source)
    return bpe, _Encoded(bpe)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``token_ids``.

    Special strings inside a text become their own token.  No token is added,
    cut off or padded.  A null or empty text has no token.
    """
    source = read_tokenizer(tokenizer_file)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoded = loaded(source)
        for batch in batches:
            runs = []
            for text in batch.column(1):
                ids = []
                for part, special in bpe.parts(text.as_py() or ""):
                    ids += map(encoded.__getitem__, pieces(part))
                    if special is not None:
                        ids.append(np.int32(special).tobytes())
                runs.append(np.frombuffer(b"".join(ids), np.int32))
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *runs])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        task, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the column ``text``: the vocabulary strings of ``token_ids`` in a row.

    Null ids give an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    source = read_tokenizer(tokenizer_file)

    @F.pandas_udf("string")
    def decode(ids):
        bpe, _ = loaded(source)
        return ids.map(lambda own: "" if own is None else bpe.decode(own.tolist()))

    return encoded.withColumn("text", decode("token_ids"))


def encoding_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text).
    """
    both = decode_documents(encode_documents(docs, tokenizer_file), tokenizer_file)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
