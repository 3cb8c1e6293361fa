"""Quality rules as a short-circuit cascade of built-in expressions.

Each rule is a condition on one text.  A sample shows how many texts a rule
rejects and how long it takes; rules that reject most for their time go first,
and a text that one rule rejects is not looked at by the next.  The order
changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows read from the head of the table to rank the rules.
SAMPLE_ROWS = 500
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once and only where it is reached."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), SPACES, ""))


def symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def written_lines(text: Column) -> Column:
    """Lines that have a word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: F.btrim(line, F.lit(SPACES)) != "")


def repeated_lines(text: Column) -> Column:
    """Lines equal to an earlier one."""
    return _let(written_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words inside runs of three words that the text has twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)),
    )

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda key, k: F.struct(key.alias("key"), k.alias("k"))))
        again = _let(
            ranked,
            lambda own: F.filter(
                own,
                lambda x, k: F.coalesce(x["key"] == F.get(own, k + 1)["key"], F.lit(False))
                | F.coalesce((k > 0) & (x["key"] == F.get(own, F.greatest(k - 1, F.lit(0)))["key"]), F.lit(False)),
            ),
        )
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["k"])),
            start,
            lambda sofar, k: F.struct(
                (sofar["words"] + F.least(F.lit(3), k - sofar["last"])).alias("words"), k.alias("last")
            ),
            lambda end: end["words"],
        )

    return _let(
        windows, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(covered(own))
    )


def shouted_words(words: Column) -> Column:
    """Words in capitals."""
    return F.size(F.filter(words, lambda word: (word == F.upper(word)) & (word != F.lower(word))))


@dataclass(frozen=True)
class Rule:
    name: str
    #: Whether a text is rejected, given the text and its words.
    rejects: Callable[[Column, Column], Column]


BASE_RULES = [
    Rule("short", lambda text, words: F.size(words) < 50),
    Rule("repetitive", lambda text, words: 100 * repeated_words(words) > 50 * F.size(words)),
]
#: Symbols, repeated lines, capitals or word lengths unlike prose.
STYLE_RULES = [
    Rule("symbols", lambda text, words: 10 * symbols(text) > F.size(words)),
    Rule("repeated lines", lambda text, words: 2 * repeated_lines(text) > F.size(written_lines(text))),
    Rule("capitals", lambda text, words: 10 * shouted_words(words) > 3 * F.size(words)),
    Rule("word length", lambda text, words: ~word_chars(text).between(2 * F.size(words), 15 * F.size(words))),
]


def cascade(rules: list[Rule], text: Column) -> Column:
    """Whether no rule rejects the text; later rules run only on what earlier ones pass."""

    def verdict(words: Column) -> Column:
        passed = F.lit(True)
        for rule in reversed(rules):
            passed = F.when(F.coalesce(rule.rejects(text, words), F.lit(False)), F.lit(False)).otherwise(passed)
        return passed

    return _let(words_of(text), verdict)


def ranked(docs: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by texts rejected per second on the head of ``docs``, highest first.

    What a job takes without any rule is no rule's cost.
    """
    # Collecting reads the first files only; writing a limited table would open them all.
    rows = docs.select(F.col("text").cast("string")).limit(SAMPLE_ROWS).collect()
    sample = docs.sparkSession.createDataFrame(rows, "text string")

    def measured(rules: list[Rule]) -> tuple[int, float]:
        rejected = sample.agg(F.count_if(~cascade(rules, F.col("text"))))
        rejected.first()  # the first run also compiles
        start = time.perf_counter()
        return rejected.first()[0], time.perf_counter() - start

    idle = measured([])[1]

    def worth(rule: Rule) -> float:
        n, seconds = measured([rule])
        return n / max(seconds - idle, 0.001)

    return sorted(rules, key=worth, reverse=True)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns as they are.

    A null, empty or blank text is too short and goes.  Equal texts get equal verdicts.
    """
    return docs.where(cascade(ranked(docs, BASE_RULES + STYLE_RULES), F.col("text").cast("string")))


def quality_report(docs: DataFrame) -> DataFrame:
    """Text statistics and the verdict for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space.  Returns ``doc_id``,
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word runs that occur twice or more),
    ``base_failed`` (too short or mostly repeated) and ``kept``.  A null text
    has no words.
    """
    text, n = F.col("text"), F.col("n_words")
    rows = docs.select("doc_id", text.cast("string").alias("text")).withColumn("words", words_of(text))
    rows = rows.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return rows.select(
        "doc_id",
        "n_words",
        word_chars(text).cast("long").alias("word_chars"),
        symbols(text).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(cascade(ranked(docs, STYLE_RULES), text)).alias("kept"),
    )
