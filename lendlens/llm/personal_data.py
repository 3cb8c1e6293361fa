"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the regular forms.  A character tagger, trained on labelled
spans, finds further ways of writing them.  No such form does without a digit,
an @ or a spelled-out "at" before a domain.  The whole text is searched for
these, and the tagger reads each place with all that belongs to it, however
long, in overlapping windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.llm.char_tagger import CharTagger
from lendlens.llm.spans import without_overlaps

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window of the tagger, and how far apart overlapping windows start.
WINDOW, STEP = 64, 32
#: Characters read before and after each place.
AROUND = 28
#: Labelled examples made for training.
EXAMPLES = 3000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A place worth reading: digits, or an "at" in any spelling with the domain after it.
_TELLING = re.compile(
    r"[0-9]++|@[\s)\]]{0,3}[\w-]*+(?:(?:\s?\.\s?|[\s(\[]{1,3}dot[\s)\]]{1,3})[\w-]++)*+"
    r"|(?<=[\s(\[])at[\s)\]]{1,3}[\w-]++(?:(?:\.|[\s(\[]{1,3}dot[\s)\]]{1,3})[\w-]++)++",
    re.IGNORECASE,
)
#: An address in any spelling; a tagged stretch is cut to it.
_ADDRESS = re.compile(
    r"[\w.%+-]+(?:[\s(\[]{0,3}@|[\s(\[]{1,3}at(?=[\s)\]])[\s)\]]{1,3}@?)[\s)\]]{0,3}[\w-]+(?:(?:\s?\.\s?|[\s(\[]{1,3}dot[\s)\]]{1,3})[\w-]+)+",
    re.IGNORECASE,
)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(end, at + 1))


def regular_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each address and number in its regular form."""
    spans = [(0, *span) for span in _emails(text)]
    if not re.search("[0-9]", text):
        return spans
    spans += [(1, *x.span()) for x in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in x[0].split("."))]
    for x in _CARD.finditer(text):
        digits = _digits(x[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *x.span()))
    return spans + [(3, *x.span()) for x in _PHONE.finditer(text) if 8 <= len(_digits(x[0])) <= 15]


_SINGLE = "abcdefghijklmnopqrstuvwxyz@.-_+() \n:/,"


@cache
def _class_table() -> np.ndarray:
    """Class of each character up to U+0100: single ones, digits, capitals, others."""
    table = np.full(257, 1, np.int8)
    table[[ord(c) for c in _SINGLE]] = np.arange(4, 4 + len(_SINGLE))
    table[48:58], table[65:91] = 2, 3
    return table


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _class_table()[np.minimum(points, 256)]


def labelled_examples(n: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up texts with labelled spans: regular and irregular forms, and numbers that are neither."""
    random = np.random.Generator(np.random.PCG64(seed))

    def pick(*choices):
        return choices[random.integers(len(choices))]

    def digits(n: int) -> str:
        return "".join(map(str, random.integers(0, 10, n)))

    def word() -> str:
        letters = "".join(chr(97 + k) for k in random.integers(0, 26, random.integers(2, 9)))
        return pick(letters, letters, letters, letters.capitalize(), letters.upper(), letters + pick(".", ",", "é", "ß", "%%%"))

    def email() -> str:
        name = word().strip(".,%éß").lower() + pick("", digits(2), "." + word().strip(".,%éß"))
        at, dot = pick("@", "@", " @ ", "(@)", " at ", " at ", " (at) ", "[at]"), pick(".", ".", " . ", " dot ", " dot ")
        domain = pick("-", "", dot).join(word().strip(".,%éß").lower() for _ in range(pick(1, 1, 1, 2, 5)))
        return name + at + domain + pick("", digits(1)) + dot + pick("com", "org", "net", f"example{dot}com")

    def ip() -> str:
        return pick(".", ".", " . ", "[.]").join(str(random.integers(0, 256)) for _ in range(4))

    def card() -> str:
        body = pick("4", "5", "3") + digits(14)
        number = body + next(d for d in "0123456789" if passes_luhn(body + d))
        return pick("", "", " ", "-", ".", "/").join(number[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        area, first, last = digits(3), digits(3), digits(4)
        return pick(
            f"+{digits(1)} ({area}) {first}-{last}", f"+{digits(2)} {area} {first} {last}", f"({area}) {first}-{last}",
            f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits(2)} {area} {first}{last}",
        )

    def other() -> str:
        hexadecimal = "".join(pick(*"0123456789abcdef") for _ in range(random.integers(8, 41)))
        return pick(
            digits(random.integers(1, 6)), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-{digits(2)}-{digits(2)}", hexadecimal,
            f"{digits(2)}:{digits(2)}", f"${digits(3)}.{digits(2)}", f'token = "{hexadecimal}"', digits(random.integers(20, 40)),
            f"{digits(2)},{digits(3)}", " ".join(digits(2) for _ in range(random.integers(3, 9))), "@" + word(),
        )

    makers, examples = (email, ip, card, phone), []
    for _ in range(n):
        text, spans = "", []
        for _ in range(random.integers(1, 4)):
            text += " ".join(word() for _ in range(random.integers(1, 6))) + pick(" ", " ", " ", "\n", ".")
            kind = int(random.integers(0, 6))
            part = makers[kind]() if kind < 4 else other()
            if kind < 4:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part + pick(" ", " ", ", ", ". ", "\n", "%%% ")
        examples.append((text + " ".join(word() for _ in range(4)), spans))
    return examples


def tagged_windows(examples: list[tuple[str, list[tuple[int, int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    """A window of character classes and one of tags (0, or 2 * kind + 1 at a start and + 2 inside) per example."""
    random = np.random.Generator(np.random.PCG64(3))
    x, y = np.zeros((2, WINDOW, len(examples)), np.int8)
    for k, (text, spans) in enumerate(examples):
        tags = np.zeros(len(text), np.int8)
        for kind, start, end in spans:
            tags[start:end] = 2 * kind + 2
            tags[start] = 2 * kind + 1
        first = random.integers(0, max(len(text) - WINDOW, 0) + 1)
        own = slice(first, first + WINDOW)
        x[: len(tags[own]), k], y[: len(tags[own]), k] = _classes(text)[own], tags[own]
    return x, y


@cache
def trained_tagger() -> CharTagger:
    tagger = CharTagger(4 + len(_SINGLE), 2 * len(KINDS) + 1)
    tagger.train(*tagged_windows(labelled_examples(EXAMPLES, seed=1)), epochs=6)
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """The places worth reading with the text around them, up to the end of the words there."""
    stretches: list[tuple[int, int]] = []
    for found in _TELLING.finditer(text):
        low, high = max(found.start() - AROUND, 0), min(found.end() + AROUND, len(text))
        if stretches and low <= stretches[-1][1]:
            low = stretches.pop()[0]
        else:
            end = stretches[-1][1] if stretches else 0
            while low > end and not text[low - 1].isspace():
                low -= 1
        while high < len(text) and not text[high].isspace():
            high += 1
        stretches.append((low, high))
    return stretches


def _plausible(kind: int, value: str) -> tuple[int, int] | None:
    """Where in a tagged stretch its value lies; none if it can't be of its kind at all."""
    digits, whole = _digits(value), (0, len(value))
    if kind == 0:
        found = _ADDRESS.search(value)
        return found and found.span()
    if kind == 1:
        parts = re.findall("[0-9]+", value)
        return whole if len(parts) == 4 and all(len(part) < 4 and int(part) < 256 for part in parts) else None
    if kind == 2:
        return whole if 16 <= len(digits) <= 19 and passes_luhn(digits) else None
    return whole if 9 <= len(digits) <= 15 and not re.search("[A-Za-z]", value) else None


def further_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[int, int, int]]]:
    """Spans the tagger finds in each text, reconciled over its windows.

    Where windows overlap, the one in which a character lies farthest from an
    edge decides its tag; spans are then read off the whole text.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places = [(k, *stretch) for k, text in enumerate(texts) for stretch in _stretches(text)]
    while places:
        own, n_windows = [], 0
        while places and n_windows < 4096:
            k, low, high = places.pop()
            last = max(high - low - WINDOW, 0)
            own.append((k, low, high, [*range(0, last, STEP), last]))
            n_windows += len(own[-1][3])
        x = np.zeros((WINDOW, n_windows), np.int8)
        first = 0
        for k, low, high, starts in own:
            classes = np.pad(_classes(texts[k][low:high]), (0, WINDOW))
            x[:, first : first + len(starts)] = classes[np.arange(WINDOW)[:, None] + starts]
            first += len(starts)
        tags, first = np.hstack([tagger.tag(x[:, k : k + 4096]) for k in range(0, n_windows, 4096)]), 0
        for k, low, high, starts in own:
            depths, decided = np.full(high - low + WINDOW, -1), np.zeros(high - low + WINDOW, np.int8)
            for start in starts:
                # An end of the stretch is no edge: there is nothing more to read behind it.
                before = np.arange(WINDOW) + (WINDOW if start == 0 else 0)
                after = np.arange(WINDOW)[::-1] + (WINDOW if start == starts[-1] else 0)
                depth, here = np.minimum(before, after), slice(start, start + WINDOW)
                decided[here] = np.where(depth > depths[here], tags[:, first], decided[here])
                depths[here] = np.maximum(depth, depths[here])
                first += 1
            for kind, start, end in _spans(decided[: high - low]):
                if value := _plausible(kind, texts[k][low + start : low + end]):
                    found[k].append((kind, low + start + value[0], low + start + value[1]))
    return found


def _spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of each run of tags of one kind; a start tag opens a new one."""
    kinds = (tags.astype(int) - 1) // 2
    opens = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)))
    closes = np.flatnonzero(np.diff(kinds, append=-1) != 0) + 1
    for start, following in zip(opens, [*opens[1:], len(tags)]):
        yield int(kinds[start]), int(start), int(min(closes[np.searchsorted(closes, start, "right")], following))


REPORT = pa.schema(
    [("doc_id", pa.int64())] + [(f"n_{kind}", pa.int64()) for kind in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())]
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Addresses and numbers of people in each whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (regular
    forms), ``base_sha256`` (digest of their spans) and ``spans`` (these and the
    tagger's; kind:start:end in code points by kind, then start, joined by
    commas).  A tagged span that overlaps a regular one is left out.  A null or
    empty text has none.
    """
    tagger = trained_tagger()

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = []
            for doc_id, text, more in zip(batch.column(0).to_pylist(), texts, further_spans(texts, tagger)):
                spans = regular_spans(text)
                more = without_overlaps(more, spans)
                counts = [sum(span[0] == k for span in spans) for k in range(len(KINDS))]
                digest = hashlib.sha256(listed(spans).encode()).hexdigest()
                rows.append(dict(zip(REPORT.names, (doc_id, *counts, digest, listed(spans + more)))))
            yield pa.RecordBatch.from_pylist(rows, REPORT)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, from_arrow_schema(REPORT))
