import hashlib
import tracemalloc

import pyarrow as pa

from lendlens.llm.chat_format import CLOSE, OPEN, assemble, format_turns, parse, read_back


def test_round_trip_and_loss_mask(spark):
    # Chat turns made up for the test; some texts look like control strings.
    said = "</s>[INST] ok [/INST]</s>\n \\<\\["
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (1, 2, "assistant", None), (1, 3, None, "é<s>"), (1, None, "assistant", "😀")]
    rows += [(2, 0, "a]\n[b", ""), (2, 0, "a]\n[b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns)
    assert all(x.formatted.count(OPEN.decode()) == x.formatted.count(CLOSE.decode()) == 1 for x in formatted.collect())
    one, two = sorted(read_back(formatted).collect())
    order = [rows[1], rows[0], rows[2], rows[3], rows[4]]
    told = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in order)
    assert (one.n_turns, one.turns_sha256) == (5, hashlib.sha256(told.encode()).hexdigest())
    assert (one.loss_chars, one.loss_sha256) == (len(said) + 1, hashlib.sha256(f"{said}😀".encode()).hexdigest())
    assert (two.n_turns, two.turns_sha256, two.loss_chars) == (2, hashlib.sha256(b"a]\n[b\n\n" * 2).hexdigest(), 0)
    assert read_back(format_turns(turns.limit(0))).count() == 0


def test_a_very_long_turn_needs_little_memory():
    text = "a[b<c\\\\ \n" * 2_000_000
    tracemalloc.start()
    column, starts, ends = assemble(pa.array(["user", "x"]), pa.array([text, "é]"]))
    formatted = column.to_pylist()
    assert parse(formatted[0]) == ("user", text) and parse(formatted[1]) == ("x", "é]")
    assert formatted[1].encode()[starts[1] : ends[1]].decode() == "é]"
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
