"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``k`` bits differ in at most ``k`` of their eight
bytes, so they share at least ``8 - k`` bytes at the same positions. The inverted index has
a posting list for each choice of ``8 - k`` positions and the bytes found there: two
fingerprints meet in a list exactly if their count of shared positional bytes reaches that
minimum. (Lists of single bytes would hold a 256th of all documents each.) Members of a list
differ in ``k`` bytes only, so a list has at most ``256 ** k`` members, however many copies
the corpus holds. Each member is then linked to those within the bit distance by looking up
its bit variants, never by comparing all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.components import connected_components
from loanframe.llm.text_rows import documents, map_texts, save

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a text; 0 without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set if more
    than half of the shingles' hashes have it, repeats included.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
    elif shingle_words > 1:
        words = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in words], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) for every row; null and empty texts have fingerprint 0."""
    return map_texts(df, [id_col], text_col, {"fp": "long"}, lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _variants(free_bits: list[int], distance: int) -> np.ndarray:
    """All non-zero masks of at most ``distance`` of the given bits."""
    masks = [sum(1 << b for b in c) for n in range(1, distance + 1) for c in combinations(free_bits, n)]
    return np.array(masks, np.uint64)


def _list_links(members: np.ndarray, masks: np.ndarray) -> list[tuple[int, int]]:
    """Links between members whose difference is one of ``masks``; one link to a predecessor suffices for a chain."""
    links = []
    if len(members) <= len(masks):
        known = np.sort(masks)
        for i in range(1, len(members)):
            apart = members[:i] ^ members[i]
            near = known[np.minimum(np.searchsorted(known, apart), len(known) - 1)] == apart
            links += [(int(members[i]), int(m)) for m in members[:i][near]]
        return links
    members = np.sort(members)
    for mask in masks:
        other = members ^ mask
        at = np.minimum(np.searchsorted(members, other), len(members) - 1)
        hit = (members[at] == other) & (other < members)
        links += list(zip(members[hit].tolist(), other[hit].tolist()))
    return links


def _forest(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As many links as needed to keep the same nodes connected: each node to one root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, r) for x in parent if (r := root(x)) != x]


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits (0 to 2)."""
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    choices = [[p for p in range(8) if p not in out] for out in combinations(range(8), max_distance)]
    keep = [sum(0xFF << 8 * p for p in c) for c in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in keep]
    masks = [_variants([b for b in range(64) if not m >> b & 1], max_distance) for m in keep]

    def link(batches):
        for batch in batches:
            found = []
            for which, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                found += _forest(_list_links(members.values.to_numpy().view(np.uint64), masks[which]))
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["src", "dst"])

    postings = distinct.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes")
    )
    lists = postings.groupBy("positions", "bytes").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return lists.select("positions", "members").mapInArrow(link, "src long, dst long")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row; component_id is the smallest id reachable over links.

    Rows with equal fingerprints, or fingerprints at most ``max_distance`` bits apart, are
    linked. Copies are collapsed to one fingerprint first, so a text that makes up a third of
    the corpus costs one index entry. Null and empty texts share fingerprint 0 and are linked
    like any other; repeated rows come back as often as they are given; a row without id takes
    the component of its text; other columns are ignored; an empty table gives no rows.
    """
    own = save(fingerprints(df, id_col, text_col, shingle_words), "simhash")
    distinct = save(own.groupBy("fp").agg(F.min(id_col).alias("low")), "simhash")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance)) if max_distance else None
    if roots is not None:
        part = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
        lowest = part.groupBy("root").agg(F.min("low").alias("component_id"))
        distinct = save(part.join(lowest, "root").select("fp", "component_id"), "simhash")
    else:
        distinct = distinct.select("fp", F.col("low").alias("component_id"))
    return own.join(distinct, "fp").select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and copy group of every document: three-word shingles, at most two differing bits."""
    return near_duplicates(documents(spark, data_dir))
