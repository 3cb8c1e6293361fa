"""Small made-up documents with odd rows, and a text generator for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words string, band string"


def prose(n, seed):
    """Made-up words, all different enough that texts of two seeds share next to nothing."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n))


def documents(spark, texts):
    """Rows with columns that clash with names the operators use inside."""
    rows = [(k, text, "en", f"s{k % 4}", len(text or ""), "r", "w", "b") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "a", "x " * 30000, "é\U0001f600 ß\x00\x0b", "a" * 50000]
