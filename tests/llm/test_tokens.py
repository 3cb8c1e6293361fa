import hashlib
import os
import random

from tokenizers import Tokenizer

from lendlens.llm.byte_bpe import encode_documents, encoding_round_trip
from lendlens.llm.jobs import tokenizer_file
from lendlens.llm.token_counts import token_counts
from tests.llm.rows import ODD, documents, prose

LETTERS = "abc XYZ  \n\t\x1c\x85\xa0'sll're éß½²٣中😀_-.՘\U0003ee55"


def texts():
    r = random.Random(6)
    parts = [*LETTERS, " the", "'ll", "<|endoftext|>"]
    return [*ODD, prose(50, 1), *("".join(r.choice(parts) for _ in range(30)) for _ in range(300))]


def test_ids_counts_and_round_trip_equal_the_library(spark):
    library, docs = Tokenizer.from_file(tokenizer_file(os.environ["TOKENIZER_DIR"])), documents(spark, texts())
    ids = {x.doc_id: x.token_ids for x in encode_documents(docs, tokenizer_file()).collect()}
    counts = {x.doc_id: x for x in token_counts(docs, tokenizer_file()).collect()}
    trips = {x.doc_id: x for x in encoding_round_trip(docs, tokenizer_file()).collect()}
    for k, text in enumerate(texts()):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert ids[k] == wanted
        assert (counts[k].n_bytes, counts[k].n_tokens) == (len((text or "").encode()), len(wanted))
        assert counts[k].over_limit == (len(wanted) > 512)
        assert trips[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert trips[k].ids_sha256 == hashlib.sha256(",".join(map(str, wanted)).encode()).hexdigest()
