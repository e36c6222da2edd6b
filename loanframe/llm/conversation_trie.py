"""Prefix trie of conversations: which openings they share, and what storing each once would save.

Conversations are cut into shards of neighbouring ids. A shard has an index of vertical bitmaps:
for every (position, turn) the set of its conversations that have this turn there. Intersecting a
node's set with the postings of the next position gives its children, depth first. Nodes of
different shards are the same if a hash of the whole prefix agrees. Sums over subtrees are taken
in each shard, where every node counts only in the shard of its smallest member, so that the
shards' sums can simply be added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanframe.llm.text_rows import save

# A shard ends at so many conversations or turns, whichever comes first; a conversation is never cut.
SHARD_CONVERSATIONS, SHARD_TURNS = 2_048, 50_000

_LOCAL = {
    "key": pa.binary(), "shard": pa.int64(), "parent": pa.binary(), "depth": pa.int64(), "bytes": pa.int64(), "first": pa.int64(),
    "members": pa.int64(), "ended": pa.int64(), "ends": pa.string(),
}
_LOCAL_TYPES = "key binary, shard long, parent binary, depth long, bytes long, first long, members long, ended long, ends string"
NODE_TYPES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _bits(members: int) -> Iterator[int]:
    """Positions of the set bits, ascending."""
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of one shard. ``conversations`` has (id, turns) by ascending id, a turn being its hash and text length.

    Yields, parents first, (key, shard, parent key, depth, text length, smallest member, members, members that end here, their ids).
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        ended[len(turns)] |= 1 << i
        for at, (turn, _) in enumerate(turns):
            postings[at, turn] |= 1 << i
    todo = [(b"", None, 0, 0, (1 << len(conversations)) - 1)]
    while todo:
        key, parent, depth, size, members = todo.pop()
        here = members & ended.get(depth, 0)
        ids = [conversations[i][0] for i in _bits(here)]
        first = conversations[(members & -members).bit_length() - 1][0]
        yield key, conversations[0][0], parent, depth, size, first, members.bit_count(), len(ids), ",".join(map(str, ids))
        rest = members ^ here
        while rest:
            turn, length = conversations[(rest & -rest).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            todo.append((hashlib.blake2b(key + turn, digest_size=16).digest(), key, depth + 1, length, child))
            rest &= ~child


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard of a stream of (id, turn hash, text length), ordered by id and turn."""

    def nodes(some):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*shard_nodes(some)), _LOCAL.values())], names=[*_LOCAL])

    some, turns = [], 0
    for batch in batches:
        for conv, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not some or some[-1][0] != conv:
                if len(some) >= most or turns >= SHARD_TURNS:
                    yield nodes(some)
                    some, turns = [], 0
                some.append((conv, []))
            if turn is not None:
                some[-1][1].append((turn, size))
                turns += 1
    if some:
        yield nodes(some)


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's share of children, leaves and savings of each of its nodes, and the parents of the nodes it counts."""
    shard = shard.sort_values("depth", ascending=False)
    at = {key: i for i, key in enumerate(shard["key"])}
    above = [at.get(parent) for parent in shard["parent"]]
    counts, smallest = shard["counts"].to_numpy(), shard["smallest"].tolist()
    children = [0] * len(shard)
    leaves = (counts & shard["leaf"]).astype(int).tolist()
    saved = (counts * (shard["total"] - 1) * shard["bytes"]).tolist()
    for i, parent in enumerate(above):  # deepest first
        if parent is not None:
            children[parent] += int(counts[i])
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    return pd.DataFrame({
        "key": shard["key"], "shard": shard["shard"], "depth": shard["depth"], "smallest": smallest, "total": shard["total"], "ends": shard["ends"],
        "parent_conv": pd.array([smallest[p] if c and p is not None else None for c, p in zip(counts, above)], "Int64"),
        "children": children, "leaves": leaves, "saved": saved,
    })


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its shards' rows, which come in order of key and shard; ids are hashed as they pass."""
    names = [f.split(" ")[0] for f in NODE_TYPES.split(", ")]
    types = [pa.string() if n == "ends_sha256" else pa.int64() for n in names]
    key, row, digest, listed = None, None, None, False
    for batch in batches:
        done = []
        for now, _, depth, smallest, total, ends, parent, *sums in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key:
                if row:
                    done.append((*row, digest.hexdigest()))
                key, row, digest, listed = now, [smallest, depth, None, total, 0, 0, 0], hashlib.sha256(), False
            row[2] = parent if row[2] is None else row[2]
            row[4:] = [a + b for a, b in zip(row[4:], sums)]
            if ends:
                digest.update(("," * listed + ends).encode())
                listed = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*row, digest.hexdigest()), types)], names=names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the first d turns of its members, the conversations that begin with
    them; the root (depth 0) has all. Columns: ``conv_id``, the smallest member; ``parent_conv_id``, that
    of the parent; ``n_convs`` members; ``n_children``; ``n_leaves``, nodes without children in the
    subtree, itself included; ``saved_tokens``, the UTF-8 bytes saved in the subtree by storing shared
    turns once; ``ends_sha256``, the digest of the ids of members that end here, ascending, joined by commas.

    Turns are ordered by ``turn``, nulls first; turns with equal numbers are ordered by a hash of their
    content. A null role or text counts as empty; repeated rows are turns of their own; rows without
    conv_id and other columns are ignored. ``conversations`` (conv_id) may name conversations without
    turns, which end at the root. No conversations give no rows. Memory of a task follows the larger of a
    shard and the longest conversation, of which only hashes are held.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.lit(1).alias("real"), turns["turn"].alias("turn"), content.alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("real")).distinct(), allowMissingColumns=True)
    rows = save(rows.where("conv_id IS NOT NULL"), "conversations")
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "real", F.asc_nulls_first("turn"), "content")
    local = save(ordered.select("conv_id", "content", "bytes").mapInArrow(lambda batches: _shards(batches, shard_conversations), _LOCAL_TYPES), "conversations")
    node = Window.partitionBy("key")  # one row per shard that has the node
    known = local.withColumns({
        "smallest": F.min("first").over(node), "total": F.sum("members").over(node), "leaf": F.sum(F.col("members") - F.col("ended")).over(node) == 0,
    }).withColumn("counts", F.col("first") == F.col("smallest"))
    summed = known.select("key", "shard", "parent", "depth", "bytes", "smallest", "total", "leaf", "counts", "ends").groupBy("shard").applyInPandas(
        _subtree_sums,
        "key binary, shard long, depth long, smallest long, total long, ends string, parent_conv long, children long, leaves long, saved long",
    )
    return summed.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_merged, NODE_TYPES)
