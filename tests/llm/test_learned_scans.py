import hashlib
import random
import re

from pyspark.sql import functions as F

from lendlens.llm.personal_data import find_personal_data, further_spans, labelled_examples, trained_tagger
from lendlens.llm.spans import without_overlaps
from lendlens.llm.toxicity import toxicity_scores
from tests.llm.rows import ODD, documents, prose


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand in every third text.
    texts = [prose(40, k) + (" you idiot, moron" if k % 3 == 0 else "") for k in range(600)] + ODD
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= x.score <= 1 for x in rows)
    assert all(x.predicted == (x.doc_id % 3 == 0) for x in rows if x.held_out and x.doc_id < 600)
    assert all(x.predicted == 0 for x in rows if x.doc_id >= 600)
    assert toxicity_scores(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_regular_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["é a.b@c.example.org, 10.0.0.300 and 10.0.0.3", "4111 1111 1111 1111 or +1 (555) 010-9999.", "v 2.0, 2024-05-01", *ODD]
    rows = {x.doc_id: x for x in find_personal_data(documents(spark, texts)).collect()}
    assert rows[0].spans == "email:2:19,ip:36:44"
    assert rows[1].spans == "card:0:19,phone:23:40"
    assert all(rows[k].spans == "" for k in range(2, len(texts)))


def test_tagger_on_examples_it_has_not_seen():
    examples = labelled_examples(300, seed=77)
    found = further_spans([text for text, _ in examples], trained_tagger())
    wanted = {(k, *span) for k, (_, spans) in enumerate(examples) for span in spans}
    tagged = {(k, *span) for k, spans in enumerate(found) for span in spans}
    assert len(wanted & tagged) > 0.7 * len(tagged) and len(wanted & tagged) > 0.5 * len(wanted)


def test_unusual_addresses_are_found_whole():
    # Addresses made up for the test.
    addresses = ["jane at example dot org", "tom.smith at very-long-company-name-of-the-north-and-south.example.org"]
    addresses += ["bob @ " + "-".join(["long"] * 30) + ".example.org", "(555) 010-9999"]
    before = "nothing to read here " * 50
    for text, spans in zip(addresses, further_spans([f"{before}write to {x} today" for x in addresses], trained_tagger())):
        assert [(a, b) for _, a, b in spans] == [(len(before) + 9, len(before) + 9 + len(text))]
    assert further_spans(["we met at noon. then at home", "a dot. at last", ""], trained_tagger()) == [[], [], []]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The regular forms by one plain pattern each."""

    def digits(x):
        return re.sub("[^0-9]", "", x)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) < 256 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    return [f"{kind}:{x.start()}:{x.end()}" for kind, (form, good) in kinds.items() for x in re.finditer(form, text) if good(x[0])]


def test_regular_forms_equal_plain_patterns(spark):
    r, pieces = random.Random(8), ["@", ".", "a", "B9", "é", " ", "-", "+", "12", "4111111111111111", "10.0.0.1", "(", ")", "007", "x@y.z", "\n"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(60))) for _ in range(3000)]
    for row in find_personal_data(documents(spark, texts)).collect():
        spans = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x.startswith(k) for x in spans) for k in ("email", "ip", "card", "phone")]
        assert set(spans) <= set(row.spans.split(","))


def test_spans_without_overlaps():
    r = random.Random(2)
    for _ in range(300):
        spans, taken = ([(0, a, a + r.randint(1, 9)) for a in r.choices(range(60), k=6)] for _ in range(2))
        assert without_overlaps(spans, taken) == [x for x in spans if not any(a < x[2] and x[1] < b for _, a, b in taken)]
