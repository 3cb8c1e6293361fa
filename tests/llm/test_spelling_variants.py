"""Spelling variants compared with testing every pair of words."""

import random
import re
from collections import Counter

from lendlens.llm.spelling_variants import spelling_variants
from tests.llm.rows import ODD, documents


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(texts):
    runs = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter()
    for run, n in runs.items():
        counts["".join(c.lower() if c.isascii() else c for c in run)] += n
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    others = {word: [x for x in counts if near(word, x)] for word in counts}
    forms = {}
    for word, n in counts.items():
        best = min(others[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(word, forms[word], root(word), n, len(others[word]), counts.get(forms[word])) for word, n in counts.items()}


def made_up_texts(n_words, letters):
    """Texts of made-up words, many of them one letter apart and of very different frequency."""
    r, texts = random.Random(3), []
    for _ in range(n_words):
        word = "".join(r.choice(letters) for _ in range(r.randint(4, 8)))
        for _ in range(4):
            k = r.randrange(len(word))
            word = r.choice((word[:k] + word[k + 1 :], word[:k] + r.choice(letters) + word[k:], word[:k] + r.choice(letters) + word[k + 1 :]))
            texts.append(f"{word}, " * r.choice((1, 3, 3, 4, 7, 20, 50)))
    return texts


def found(spark, texts):
    return [tuple(row) for row in spelling_variants(documents(spark, texts)).collect()]


def test_finds_what_comparing_every_pair_finds(spark):
    texts = [*ODD, *ODD, *made_up_texts(150, "abEÉÿ×"), "nn" + "o" * 40 + " " + "n" + "o" * 40, None]
    rows = found(spark, texts * 3)
    assert set(rows) == brute_force(texts * 3) and len(rows) > 200
    assert any(root != form for _, form, root, *_ in rows if form)


def test_words_dealt_to_many_buckets(spark, monkeypatch):
    monkeypatch.setattr("lendlens.llm.spelling_variants.BUCKET_WORDS", 20)
    texts = made_up_texts(150, "abc")
    assert set(found(spark, texts)) == brute_force(texts)


def test_empty_table_and_texts_without_words(spark):
    assert found(spark, []) == [] and found(spark, [None, "", "12 %"]) == []
