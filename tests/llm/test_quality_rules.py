import re
from collections import Counter

from lendlens.llm.quality_rules import keep_good_documents, quality_report
from tests.llm.rows import ODD, documents, prose


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_statistics_equal_a_plain_count(spark):
    texts = [*ODD, "a b c a b c a b c d", "a a a a a", "x\ny\nx\n \n \nx", prose(80, 1), "# & | a<b>"]
    rows = {r.doc_id: r for r in quality_report(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text)


def test_good_documents_stay_as_they_are(spark):
    bad = [" ".join(w + "%%%" for w in prose(80, 2).split()), prose(80, 3).upper(), "the " * 90]
    docs = documents(spark, [prose(80, 1), prose(80, 1), *bad, *ODD])
    assert keep_good_documents(docs).collect() == docs.where("doc_id < 2").collect()
    assert quality_report(docs.limit(0)).count() == 0
