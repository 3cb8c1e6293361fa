"""Prefix trie of conversations, built from its deepest turns up.

A conversation is a path of turns.  The trie is found by peeling: start at the
greatest depth, merge the conversations that end there with the nodes that
survived from below, report each merged node, strip its last turn, and go on one
turn higher.  Counts over whole subtrees are added up on the way, so one descent
gives every node with its totals.

Tasks peel ranges of conversations in the order of their paths.  Only nodes on
the path of a range's first or last conversation can go on in another range.
They stay open, with their partial counts, as two rows per range.  The open rows
are peeled again in far fewer ranges, and at last in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.components import written

#: Turns in a range: at most, and at least if there are enough.
MOST_TURNS, LEAST_TURNS = 1 << 20, 1 << 14
#: Open rows that one task may finish.
LAST_ROWS = 4096
#: Bytes of a turn's key in a path.
KEY = 16

#: What a path carries for a node on it: depth, members, smallest member, children, childless nodes, repeated
#: characters, and the digest of the members that end there.
PART = [("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64())]
PART += [("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())]
#: Those of them that add up where nodes merge.
COUNTS = ("n_convs", "n_children", "n_leaves", "saved")
ROWS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()),
    ("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(pa.struct(PART))),
])
SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string,"
    " key binary, parent_key binary, path binary, sizes array<long>, parts array<struct<depth: long, n_convs: long,"
    " conv_id: long, n_children: long, n_leaves: long, saved: long, ends: string>>"
)


def end_digests(conversations: DataFrame) -> DataFrame:
    """``id``, and ``ends``: SHA-256 of the ascending ``conv_id`` with that path id, joined by commas.

    The ids stream through a task in order, so that it never holds all of a group.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            ids, convs, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            first = 0
            while first < len(ids):
                last = first + 1
                while last < len(ids) and ids[last] == ids[first]:
                    last += 1
                part = ",".join(map(str, convs[first:last])).encode()
                if ids[first] == path:
                    digest.update(b"," + part)
                else:
                    if path is not None:
                        done.append((path, digest.hexdigest()))
                    path, digest = ids[first], hashlib.sha256(part)
                first = last
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["id", "ends"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["id", "ends"])

    rows = conversations.select("id", "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
    return rows.mapInArrow(task, "id binary, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different sequence of turns, as the peeling reads it.

    Only a 16-byte key and the length of each turn are gathered, never texts.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    key = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    turns = turns.select("conv_id", F.struct(F.row_number().over(order).alias("place"), key.alias("key"), F.length("text").cast("long").alias("size")).alias("turn"))
    known = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    path = F.unhex(F.array_join(F.coalesce("turns.key", F.array()), ""))
    sizes = F.coalesce("turns.size", F.array().cast("array<long>"))
    paths = ids.join(known, "conv_id", "left").select("conv_id", path.alias("path"), sizes.alias("sizes"))
    paths = written(paths.withColumn("id", F.unhex(F.md5("path"))), "conversation-paths")
    distinct = paths.groupBy("path", "sizes", "id").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    zero = F.lit(0).cast("long")
    part = F.struct(
        F.size("sizes").cast("long").alias("depth"), "n_convs", "conv_id",
        zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved"), "ends",
    )
    return distinct.join(end_digests(paths), "id").select("path", "sizes", F.array(part).alias("parts"))


def _shared_turns(keys: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before; -1 for the first path."""
    shared = np.full(len(depths), -1)
    both = np.minimum(depths[1:], depths[:-1])
    rows = np.repeat(np.arange(len(both)), both)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((keys[starts[rows] + place] != keys[starts[rows + 1] + place]).any(axis=1))
    shared[1:] = both
    np.minimum.at(shared, rows[differ] + 1, place[differ])
    return shared


def _parts(column: pa.ChunkedArray) -> tuple[dict[str, np.ndarray], list[str | None]]:
    """What the paths carry, as whole numbers with the ``row`` of their path, and the digests that ``ends`` counts in."""
    parts = pc.list_flatten(column).combine_chunks()
    digests = parts.field("ends").to_pylist()
    values = {name: parts.field(name).to_numpy(zero_copy_only=False) for name, _ in PART if name != "ends"}
    values["ends"] = np.where([x is not None for x in digests], np.arange(len(digests)), -1)
    sizes = pc.list_value_length(column).to_numpy()
    return values | {"row": np.repeat(np.arange(len(sizes)), sizes)}, digests


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[: KEY * depth]).digest()


def peel(paths: pa.Table, last: bool, again: bool) -> pa.Table:
    """The nodes of ``paths``, which are sorted by path, and the open rows unless nothing can follow the ``last``.

    Nodes peeled ``again`` carry a key, by which nodes reported earlier find their parent.
    """
    paths = paths.combine_chunks()
    depths = pc.list_value_length(paths["sizes"]).to_numpy().astype(np.int64)
    starts = np.cumsum(depths) - depths
    sizes = pc.list_flatten(paths["sizes"]).to_numpy()
    texts = paths["path"].to_pylist()
    shared = _shared_turns(np.frombuffer(b"".join(texts), np.int64).reshape(-1, KEY // 8), starts, depths)

    ended, digests = _parts(paths["parts"])
    below = above = {name: values[:0] for name, values in ended.items()}
    edges = dict.fromkeys(() if last else (0, len(depths) - 1))
    edges, found = {edge: [] for edge in edges}, []

    def report(nodes: dict[str, np.ndarray], parents: list[int | None], parent_keys: list[bytes | None], depth: int) -> None:
        keys = [_key(texts[row], depth) for row in nodes["row"]] if again else [None] * len(parents)
        ends = [digests[k] if k >= 0 else None for k in nodes["ends"]]
        columns = {name: nodes[name] for name in ("conv_id", *COUNTS)}
        columns |= {"depth": np.full(len(parents), depth), "parent_conv_id": parents, "ends": ends, "key": keys, "parent_key": parent_keys}
        found.append(pa.table([pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(len(parents), x.type) for x in ROWS], ROWS))

    for depth in range(int(depths.max()), -1, -1):
        # Conversations that end at this depth join the nodes that survived from below.
        new = ended["depth"] == depth
        nodes = {name: np.concatenate([above[name], values[new]]) for name, values in ended.items()}
        order = np.argsort(nodes["row"], kind="stable")
        nodes = {name: values[order] for name, values in nodes.items()}
        deep = np.flatnonzero(depths >= depth)
        prefix = np.zeros(len(depths), np.int64)
        prefix[deep] = np.cumsum(shared[deep] < depth)
        first = np.flatnonzero(np.diff(prefix[nodes["row"]], prepend=-1))
        merged = {name: np.add.reduceat(nodes[name], first) for name in COUNTS}
        merged |= {"conv_id": np.minimum.reduceat(nodes["conv_id"], first), "ends": np.maximum.reduceat(nodes["ends"], first)}
        merged |= {"row": nodes["row"][first], "depth": np.full(len(first), depth)}

        # A node on the first or last path of the range may go on in another one.
        numbers, closed = prefix[merged["row"]], np.ones(len(first), bool)
        for edge, parts in edges.items():
            for k in np.flatnonzero(closed & (numbers == prefix[edge])) if depths[edge] >= depth else ():
                part = {name: int(merged[name][k]) for name, _ in PART if name != "ends"}
                parts.append(part | {"ends": digests[merged["ends"][k]] if merged["ends"][k] >= 0 else None})
                closed[k] = False

        # The nodes one turn deeper learn who their parent is, or its key while that is open.
        parent = np.searchsorted(numbers, prefix[below["row"]])
        convs = [int(merged["conv_id"][k]) if closed[k] else None for k in parent]
        open_keys = {k: _key(texts[merged["row"][k]], depth) for k in np.flatnonzero(~closed)}
        report(below, convs, [open_keys.get(k) for k in parent], depth + 1)

        below = {name: values[closed] for name, values in merged.items()}
        below["n_leaves"] = np.where(below["n_children"] == 0, 1, below["n_leaves"])
        if depth:
            below["saved"] = below["saved"] + (below["n_convs"] - 1) * sizes[starts[below["row"]] + depth - 1]
        above = below | {"n_children": np.ones_like(below["row"]), "ends": np.full_like(below["row"], -1)}
    report(below, [None] * len(below["row"]), [None] * len(below["row"]), 0)

    rows = [row | {"parts": edges[edge]} for edge in edges for row in paths.slice(edge, 1).select(["path", "sizes"]).to_pylist()]
    return pa.concat_tables([*found, pa.Table.from_pylist(rows, ROWS)])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    lists further ``conv_id``, for conversations without turns.  Turns are ordered
    by ``turn`` (null first), then role and text; a null role or text is empty,
    repeated rows are turns of their own, and rows without ``conv_id`` are left
    out.  A node stands for a sequence of first turns, the root for none; its
    members are the conversations that start so.  Without conversations there is
    no node.

    Returns ``conv_id`` (smallest member; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved`` (characters that
    sharing the subtree's turns saves) and ``ends`` (SHA-256 of the comma-joined
    ascending ids of members that end at the node; null if none does).

    A task holds 24 bytes for each turn of a conversation, never its texts.
    """
    ids = turns.select("conv_id")
    rows = written(conversation_paths(turns, ids.union(conversations.select("conv_id")) if conversations else ids), "conversation-rows")
    found, again, last = [], False, False
    while not last:
        n_rows, n_turns = rows.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
        last = n_rows <= LAST_ROWS
        in_range = min(max((n_turns or 0) // 32, LEAST_TURNS), MOST_TURNS)
        dealt = rows.repartition(1) if last else rows.repartitionByRange(n_turns // in_range + 1, "path")

        def task(batches: Iterator[pa.RecordBatch], last: bool = last, again: bool = again) -> Iterator[pa.RecordBatch]:
            if batches := [batch for batch in batches if batch.num_rows]:
                yield from peel(pa.Table.from_batches(batches), last, again).to_batches(1 << 14)

        peeled = written(dealt.sortWithinPartitions("path").mapInArrow(task, SCHEMA), "conversation-nodes")
        found.append(peeled.where("path is null"))
        rows, again = peeled.where("path is not null").select("path", "sizes", "parts"), True

    nodes, names = reduce(DataFrame.union, found), ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends"]
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    late = nodes.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    return nodes.where("parent_key is null").select(names).union(late.withColumnRenamed("parent", "parent_conv_id").select(names))
