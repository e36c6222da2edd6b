import hashlib
import random

import pytest

from loanframe.llm.conversation_trie import prefix_trie


def trie_by_prefixes(conversations):
    """All nodes by comparing every prefix of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv)
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        has_child = {p[:-1] for p in members if p}
        out.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in has_child for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("shard", [3, 2048])
def test_nodes_equal_those_of_all_prefixes(spark, shard):
    rnd = random.Random(shard)
    # Made-up turns: few different ones, so that conversations share openings.
    turns = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", "hi"), ("u", "serhi"), ("user", "")]
    conversations = {3 * i - 20: [rnd.choice(turns[: 1 + d % 6 + i % 2]) for d in range(rnd.randint(0, 5))] for i in range(60)}
    conversations[500] = [turns[0]] * 300
    rows = [(c, None if d == 0 else d, r or None, t or None, 7) for c, ts in conversations.items() for d, (r, t) in enumerate(ts)]
    rnd.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "hi", 7)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie(df, ids, shard).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_prefixes(conversations)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, 1, "user", "hi")] * 2 + [(2, 1, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(df).collect()) == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 0)]
    assert prefix_trie(df.limit(0)).count() == 0
