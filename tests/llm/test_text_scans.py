import hashlib
import time
from itertools import combinations, product

import numpy as np

from lendlens.llm.decontamination import Passages, benchmark_overlaps, drop_contaminated, largest_overlap
from lendlens.llm.license_scan import scan_licenses, scan_text
from lendlens.llm.secret_scan import MASK, candidates, mask_secrets, scan_secrets
from tests.llm.rows import ODD, documents, prose


def test_benchmark_passages_are_found_with_words_replaced(spark):
    item = prose(30, 7).split()
    changed = [*item[:9], "other", *item[10:20], "words", *item[21:]]
    texts = [f"{prose(50, 1)} {' '.join(item)} {prose(9, 2)}", " ".join(changed).upper(), prose(90, 3), " ".join(item[:8]), *ODD]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "too short")], "item_id long, text string")
    found = {(x.doc_id, x.item_id): (x.first_word, x.n_words, x.n_equal) for x in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 5): (50, 30, 30), (1, 5): (0, 30, 28)}
    assert drop_contaminated(docs, benchmark).collect() == docs.where("doc_id > 1").collect()
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_overlaps_count_whole_not_only_their_cleanest_part():
    passages = Passages([(1, prose(15, 7))])
    words = passages.words.copy()
    words[[9, 11]] = 0
    assert passages.overlaps(words, np.array([0, 15])) == [(0, 0, 0, 15, 13)]


def test_largest_overlap_for_all_replacements_in_a_short_item():
    stretches = [(a, b) for a in range(14) for b in range(a + 1, 15)]
    for equal in product((False, True), repeat=14):
        counts = [(sum(equal[a:b]), b - a) for a, b in stretches]
        most = max((same for same, n in counts if same >= 4 * (n - same)), default=0)
        first, n, same = largest_overlap(np.array(equal))
        assert same == most == sum(equal[first : first + n]) and same >= 4 * (n - same)


def test_passages_are_found_wherever_words_are_replaced():
    for n in range(11, 26):
        passages = Passages([(1, prose(n, 7))])
        places = np.array(list(combinations(range(n), min(n - 11, n // 5))), int)
        texts = np.tile(passages.words, (len(places), 1))
        np.put_along_axis(texts, places, np.uint64(0), 1)
        assert len(passages.overlaps(texts.ravel(), np.arange(len(places) + 1) * n)) == len(places)


def test_short_items_are_found_as_whole_copies(spark):
    question = "Which river flows through Lima?"
    texts = [f"{prose(20, 1)} which RIVER flows, through lima. {question}", "which river flows", "through Lima", "Which river flows through Cusco?", None]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(1, question), (2, prose(30, 2)), (3, "Cusco"), (4, question)], "item_id long, text string")
    found = sorted(tuple(x) for x in benchmark_overlaps(docs, benchmark).collect())
    assert found == [(0, 1, 20, 5, 5), (0, 4, 20, 5, 5), (3, 3, 4, 1, 1)]
    assert [x.doc_id for x in drop_contaminated(docs, benchmark).collect()] == [1, 2, 4]


def test_licence_phrases_and_notices_with_errors(spark):
    texts = ["Under the GNU General\nPublic  License. MIT License!", "Relesed under the MIT licence", "mitt license", *ODD]
    rows = {x.doc_id: x for x in scan_licenses(documents(spark, texts)).collect()}
    first = rows[0]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (8, 2, 2, 6)
    assert (first.base_labels, first.labels, first.score) == ("gpl,mit", "gpl,mit", 1.0)
    assert (rows[1].base_labels, rows[1].labels) == ("", "mit") and 0 < rows[1].score < 1
    assert all(rows[k].labels == "" and rows[k].score == 0 for k in range(2, len(texts)))


def test_each_of_several_close_notices_is_found():
    # Typing errors made up for the test.
    lines = ["relesed under the mit license", "released under the mit license", "relesed undr the mit license"]
    notices = scan_text(" and ".join(lines))[2]
    assert notices == [(0, 4, "mit", 1), (6, 10, "mit", 0), (12, 16, "mit", 2)]


def test_secrets_by_owner(spark):
    # Credentials made up for the test.
    shared, own = "deadbeef" * 4, "0123456789abcdef" * 2
    texts = [f"é token = '{shared}' x"] * 4 + [f"Password: {own}, é", "secret: token: abcdef", *ODD]
    docs = documents(spark, texts)
    rows = {x.doc_id: x for x in scan_secrets(docs).collect()}
    assert rows[0].spans == "assign:2:43,hex:11:43" and rows[0].n_live == 0
    assert rows[4].spans == "assign:0:42,hex:10:42" and rows[4].n_live == 2
    assert rows[4].base_sha256 == hashlib.sha256(rows[4].spans.encode()).hexdigest()
    assert all(rows[k].spans == "" for k in range(5, len(texts) - 1)) and rows[len(texts) - 1].n_hex == 1
    masked = {x.doc_id: x.text for x in mask_secrets(docs).collect()}
    assert masked == dict(enumerate(texts)) | {4: f"Password: {MASK}, é", len(texts) - 1: MASK}
    assert scan_secrets(docs.limit(0)).count() == 0


def test_masking_keeps_columns_whatever_their_names(spark):
    # Credentials made up for the test.
    rows = [(1, "token = abcdef123456", "s", 5, "x"), (2, None, "s", 6, "y"), (3, "token = abcdef123456", "s", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key int, live_spans string")
    assert [tuple(x) for x in mask_secrets(docs).orderBy("doc_id").collect()] == [(k, text and f"token = {MASK}", *rest) for k, text, *rest in rows]


def test_repositories_of_unknown_owner_count(spark):
    docs = spark.createDataFrame([(k, "token = abcdef123456", None) for k in range(3)], "doc_id long, text string, source string")
    assert {x.n_live for x in scan_secrets(docs).collect()} == {0}
    assert {x.n_live for x in scan_secrets(docs.limit(2)).collect()} == {1}


def seconds(task, text):
    start = time.process_time()
    task(text)
    return time.process_time() - start


def test_time_grows_in_step_with_the_text():
    # Typing errors and credentials made up for the test.
    for task, part in ((scan_text, "relesed under the mit license and mit license "), (candidates, "token = abcdef123456, " + "aB3" * 12 + " ")):
        task(part)
        assert seconds(task, part * 2000) < 3.5 * seconds(task, part * 1000) + 0.3
    n = 1000
    assert len(scan_text("relesed under the mit license " * n)[2]) == n
