"""Licence phrases and short licence notices, the latter also with typing errors.

A notice with ``k`` errors still holds one of ``k + 1`` parts unchanged, so all
parts of all notices are searched at once and the regex engine verifies the
notice, errors bounded, around each part found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices as words in lower case, with the label of their licence.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: One error (a letter added, lost or changed) per so many letters of a notice.
LETTERS_PER_ERROR = 12

_NOTICE = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("errors", pa.int64())])
REPORT = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(_NOTICE))]
)

_AS_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256)
)


@cache
def _search() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """The parts of all notices with their places, and a pattern for each notice."""
    parts: dict[str, list[tuple[str, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        errors = len(notice) // LETTERS_PER_ERROR
        edges = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        for start, end in zip(edges, edges[1:]):
            parts.setdefault(notice[start:end], []).append((notice, start))
        patterns[notice] = regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
    found = ahocorasick.Automaton()
    for part, places in parts.items():
        found.add_word(part, (len(part), places))
    found.make_automaton()
    return found, patterns


def notices_in(text: str) -> list[tuple[int, int, str, int]]:
    """Notices in ``text`` (words in lower case, one space between): start, end, notice and errors.

    Of overlapping finds of one notice the one with the fewest errors counts.
    """
    parts, patterns = _search()
    windows: dict[str, list[list[int]]] = {}
    for last, (size, places) in parts.iter(text):
        for notice, start in places:
            errors = len(notice) // LETTERS_PER_ERROR
            low = max(0, last + 1 - size - start - errors)
            high = low + len(notice) + 3 * errors
            own = windows.setdefault(notice, [])
            if own and low <= own[-1][1]:
                own[-1][1] = max(own[-1][1], high)
                own[-1][0] = min(own[-1][0], low)
            else:
                own.append([low, high])
    return sorted(x for notice, own in windows.items() for low, high in own for x in _matches(text, notice, low, high))


def _matches(text: str, notice: str, low: int, high: int) -> Iterator[tuple[int, int, str, int]]:
    """The finds of one notice between two places, read a few lengths of it at a time."""
    pattern, errors = _search()[1][notice], len(notice) // LETTERS_PER_ERROR
    shortest, longest = len(notice) - errors, len(notice) + errors
    while high - low >= shortest:
        end = min(low + 4 * longest, high)
        match = pattern.search(text, low, end)
        # A better match may overlap this one from the right; each further one has fewer errors.
        while match and end < min(match.end() + longest, high):
            end = min(match.end() + longest, high)
            match = pattern.search(text, low, end)
        if not match:
            low = end if end == high else end - longest + 1
            continue
        # The best match need not be the first: others may stand before it.
        yield from _matches(text, notice, low, match.start())
        yield match.start(), match.end(), notice, sum(match.fuzzy_counts)
        low = match.end()


def _word_numbers(text: str | bytes, places: list[int]) -> dict[int, int]:
    """The number of spaces before each of the places, counted in one pass."""
    numbers, before, n = {}, 0, 0
    for place in sorted(set(places)):
        n += text.count(" " if isinstance(text, str) else b" ", before, place)
        numbers[place], before = n, place
    return numbers


def scan_text(text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, int]]]:
    """Number of words, phrases with the word they start at, and notices by first and last word."""
    words = text.encode().translate(_AS_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        wanted, place = f" {phrase} ".encode(), -1
        while (place := joined.find(wanted, place + 1)) >= 0:
            found.append((place, label))
    numbers = _word_numbers(joined, [place for place, _ in found])
    phrases = [(numbers[place], label) for place, label in found]
    plain = joined.decode()
    notices = notices_in(plain)
    numbers = _word_numbers(plain, [place for start, end, *_ in notices for place in (start + 1, end)])
    notices = [(numbers[start + 1] - 1, numbers[end] - 1, NOTICES[notice], errors) for start, end, notice, errors in notices]
    return len(words), sorted(phrases), notices


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each whole text of ``docs`` (``doc_id``, ``text``).

    Words are runs of letters and digits; A-Z count as a-z.  Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of a phrase, null without one),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices),
    ``score`` (1 for a phrase or a notice without errors, less per error, 0
    without either) and ``notices`` (first word, last word, label and errors of
    each notice).  A null or empty text has no word.
    """
    def row(doc_id: int | None, text: str | None) -> dict:
        n_words, phrases, notices = scan_text(text or "")
        places, base = [place for place, _ in phrases], {label for _, label in phrases}
        best = min([0] * bool(phrases) + [errors for *_, errors in notices], default=None)
        return {
            "doc_id": doc_id,
            "n_words": n_words,
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {label for _, _, label, _ in notices})),
            "score": 0.0 if best is None else 1 / (1 + best / 4),
            "notices": [dict(zip(("first", "last", "label", "errors"), notice)) for notice in notices],
        }

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(doc_id.as_py(), text.as_py()) for doc_id, text in zip(*batch.columns)]
            yield pa.RecordBatch.from_pylist(rows, REPORT)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, from_arrow_schema(REPORT))
