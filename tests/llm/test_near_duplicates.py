import random

from lendlens.llm.near_duplicates import band_sizes, fingerprints, near_duplicate_groups, pairs_apart
from lendlens.operators.components import components
from tests.llm.rows import ODD, documents, prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}


def grouped(texts, size, percent):
    sets, group = [shingles(text, size) for text in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    r, texts = random.Random(4), [*ODD, "A", "a b", "a  B"]
    for seed in range(12):
        base = prose(120, seed).split()
        for _ in range(12):  # copies with 0 to 9 words replaced
            copy = list(base)
            for _ in range(r.randrange(10)):
                copy[r.randrange(len(copy))] = r.choice(("one", "two", "three"))
            texts.append(" ".join(copy))
    found = near_duplicate_groups(documents(spark, texts), 3, 85).collect()
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(grouped(texts, 3, 85)))
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)
    assert all(x.n_shingles == len(shingles(texts[x.doc_id], 3)) for x in found)


def test_pairs_just_alike_enough_share_a_band(spark):
    texts = []
    for seed in range(3000):  # 80 of 100 different words in common
        words = [f"{seed}x{k}" for k in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[:80] + words[90:])]
    bands = {x.doc_id: set(x.bands) for x in fingerprints(documents(spark, texts), 1, 80).collect()}
    assert all(bands[k] & bands[k + 1] for k in range(0, len(texts), 2))
    for percent in range(10, 101):
        n_bands, n_rows = band_sizes(percent)
        assert (1 - (percent / 100) ** n_rows) ** n_bands <= 4e-5


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.component_id or 0, x.kept) for x in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(9)] + [(60, 60), (71, 70), (None, 3)], "a long, b long")
    found = {x.id: x.component for x in components(links).collect()}
    assert found == {k: 0 for k in range(10)} | {70: 70, 71: 70}


def variations(n, words, changed, seed):
    """Texts that each replace some words of one text by new ones."""
    r, base = random.Random(seed), prose(words, seed).split()
    texts = []
    for k in range(n):
        copy = list(base)
        for place in r.sample(range(words), r.choice(changed)):
            copy[place] = f"{k}x{place}" if r.random() < 0.7 else r.choice(("one", "two", "three"))
        texts.append(" ".join(copy))
    return texts


def test_many_variations_of_one_text(spark):
    texts = variations(300, 100, (1, 2, 3, 4, 5, 6, 8, 12), 5) + variations(100, 60, (4, 5), 6)
    found = near_duplicate_groups(documents(spark, texts), 3, 85).collect()
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(grouped(texts, 3, 85)))
    assert 20 < len({x.component_id for x in found}) < 380


def test_compares_few_pairs_of_a_large_group_without_links(spark, monkeypatch):
    sizes = []

    def counting(*args):
        found = pairs_apart(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr("lendlens.llm.near_duplicates.pairs_apart", counting)
    for n in (200, 400, 800):
        near_duplicate_groups(documents(spark, variations(n, 100, (7, 8, 9), 3)), 3, 85).count()
    assert sizes[2] < 4 * 800
