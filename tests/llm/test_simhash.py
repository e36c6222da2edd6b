import random

import pytest
import xxhash

from loanframe.llm.components import connected_components
from loanframe.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def components_by_search(nodes, linked):
    """Smallest reachable node of every node, by comparing all pairs."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += [y for y in nodes if y not in out and linked(x, y)]
    return out


def test_fingerprint_follows_its_definition():
    text = "The cat\tSAT on the mat the cat"
    words = text.translate({i: i + 32 for i in range(65, 91)}).replace("\t", " ").split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) % 2**64 == want
    assert fingerprint("One two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, distance):
    rnd = random.Random(distance)
    seeds = [rnd.getrandbits(64) for _ in range(25)] + [0]
    fps = set(seeds)
    for s in seeds:
        for _ in range(12):
            for _ in range(rnd.randint(1, 3)):
                s ^= 1 << rnd.randrange(64)
            fps.add(s)
    # One crowded list: many fingerprints that differ in two bytes only.
    fps |= {seeds[0] ^ rnd.getrandbits(16) for _ in range(300)}
    signed = {f - 2**64 if f >> 63 else f for f in fps}
    want = components_by_search(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance)
    links = fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), distance)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {f: roots.get(f, f) for f in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long_text), (9, long_text), (9, long_text), (7, None), (3, ""), (8, "two words"), (None, "two words"), (11, long_text.replace("word17 ", "other "))]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fp int")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(df).collect())
    assert [g for g in got if g[0] != 11] == [(-1, 8), (3, 3), (5, 5), (7, 3), (8, 8), (9, 5), (9, 5)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7)], "src long, dst long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {500: 400}
