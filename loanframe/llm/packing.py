"""Packing tokenised documents into sequences of a fixed length.

Packing only depends on how many pieces there are of each length, and lengths are bounded
by the sequence. So the driver solves one small problem over that histogram: which
combinations of lengths (configurations) fill sequences, and how often to use each. Spark
then gives every piece a rank among the pieces of its length, and the rank decides its place.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from loanframe.llm.text_rows import documents, map_texts, save

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Expanded where it is read, so each machine may keep the vocabulary in a place of its own.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


class WordEncoder:
    """Token ids of texts as packed little-endian 32-bit integers.

    The vocabulary splits texts into words before merging characters, so a word's ids do not
    depend on its neighbours and are remembered. Texts with characters beyond Latin-1 or with
    marks that could be special tokens go through the tokenizer as they are.
    """

    LETTER, NUMBER = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
    PLAIN = re.compile(r"[^\t\n\r -~¡-ÿ]|<\|")
    WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTER}]+|[{NUMBER}]|[^\s{LETTER}{NUMBER}]+")
    # Words remembered by a worker (about 250 bytes each); beyond that it starts afresh.
    REMEMBERED = 600_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(os.path.expandvars(path))
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        ids = np.array(self.words.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1  # the last token of a word, and no other, carries the word end
        raw, at = ids.tobytes(), 0
        for word, stop in zip(words, (4 * stops).tolist(), strict=True):
            self.known[word] = raw[at:stop]
            at = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if self.PLAIN.search(t) else self.WORD.findall(t.lower()) for t in texts]
        if len(self.known) > self.REMEMBERED:
            self.known = {}
        new = set().union(*filter(None, split)).difference(self.known)
        if new:
            self._learn(list(new))
        return [
            np.array(self.whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if w is None else b"".join(map(self.known.__getitem__, w))
            for t, w in zip(texts, split)
        ]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(df: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each text's ids and an end-of-document id, cut after every ``size`` ids."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def make():
        encoder = _encoder(tokenizer)

        def cut(texts):
            ids = [i + end for i in encoder.encode(texts)]
            return [len(i) // 4 for i in ids], [[zlib.crc32(i[a : a + 4 * size]) for a in range(0, len(i), 4 * size)] for i in ids]

        return cut

    whole = map_texts(df, [id_col], text_col, {"_n": "long", "_crc": "longs"}, make)
    start = F.col("piece").cast("long") * size
    return whole.select(id_col, "_n", F.posexplode("_crc").alias("piece", "ids_crc32")).select(
        id_col, "piece", start.alias("start"), F.least(F.lit(size), F.col("_n") - start).cast("long").alias("length"), "ids_crc32"
    )


def _best_fills(lengths: np.ndarray, worth: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack pricing: for every capacity the most valuable last length to add, and the capacity left after it (-1: add none)."""
    best, pick = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        k = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if k:
            value = worth[:k] + best[room - lengths[:k]]
            j = int(value.argmax())
            if value[j] > best[room]:
                best[room], pick[room] = value[j], j
    return best, pick


def _fill(room: int, pick: np.ndarray, lengths: np.ndarray) -> list[int]:
    out = []
    while room > 0:
        j = pick[room]
        if j < 0:
            room -= 1
        else:
            out.append(int(j))
            room -= int(lengths[j])
    return out


def configurations(histogram: np.ndarray, size: int, passes: int = 24, sharpness: float = 8.0) -> list[tuple[dict[int, int], int]]:
    """[({length: pieces}, sequences)] that place every piece; ``histogram[l]`` is the number of pieces of length l.

    The linear program "fewest configurations that cover all lengths" is solved by
    multiplicative weights. A length's price is its share of a sequence, scaled up while it
    lags behind in coverage. Each pass prices all completions at once with a knapsack table
    and adds the best configuration of every lagging length. The fractional amounts are
    rounded down, and what is left is packed longest first, each piece into the best fit.
    """
    lengths = np.flatnonzero(histogram)
    need = histogram[lengths].astype(float)
    covered, amounts = np.zeros(len(lengths)), {}
    for step in range(1, passes + 1):
        worth = lengths / size * np.exp(-sharpness * (covered / need - (step - 1) / passes))
        pick = _best_fills(lengths, worth, size)[1]
        for i in range(len(lengths) - 1, -1, -1):
            lag = need[i] * step / passes - covered[i]
            if lag > 1e-9:
                config = np.array(sorted([i, *_fill(size - int(lengths[i]), pick, lengths)]))
                items, each = np.unique(config, return_counts=True)
                amount = lag / each[items == i][0]
                covered[items] += each * amount
                key = tuple(zip(items.tolist(), each.tolist()))
                amounts[key] = amounts.get(key, 0.0) + amount
    left, plan = histogram[lengths].copy(), []
    for key, amount in sorted(amounts.items(), key=lambda x: -x[1]):
        times = min(int(amount), *(int(left[i]) // n for i, n in key))
        if times:
            for i, n in key:
                left[i] -= n * times
            plan.append(({int(lengths[i]): n for i, n in key}, times))
    while left.any():
        config, room, after = {}, size, left.copy()
        while room > 0:
            fits = np.flatnonzero(after[: np.searchsorted(lengths, room, "right")])
            if not len(fits):
                break
            i = int(fits[-1])
            n = min(int(after[i]), room // int(lengths[i]))
            config[i], room = n, room - n * int(lengths[i])
            after[i] = 0
        times = min(int(left[i]) // n for i, n in config.items())
        for i, n in config.items():
            left[i] -= n * times
        plan.append(({int(lengths[i]): n for i, n in config.items()}, times))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, first offset), ordered by length and rank."""
    rows, used, sequence = [], {}, 0
    for config, times in plan:
        offset = 0
        for length, n in config.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame, id_col: str, rows_per_task: int = 200_000) -> DataFrame:
    """``pieces`` with their rank (from 0) among pieces of the same length.

    Pieces of one length are spread over salts, each ranked in its own task; a running count
    over the few (length, salt) groups turns those ranks into one numbering.
    """
    salts = pieces.count() // rows_per_task + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "salt").count()
    firsts = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy(id_col, "piece", "ids_crc32")
    return salted.withColumn("n", F.row_number().over(within)).join(firsts, ["length", "salt"]).withColumn("rank", F.col("first") + F.col("n") - 1)


def pack_documents(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str = TOKENIZER, size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset).

    Only documents longer than a sequence are cut. Offsets in a sequence have no gaps. A null
    or empty text is one piece with just the end-of-document id; repeated rows are packed as
    often as they are given; other columns are ignored; an empty table gives no rows.
    """
    pieces = save(token_pieces(df, id_col, text_col, tokenizer, size), "packing")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        histogram[length] = n
    # A few thousand configurations whatever the corpus size, so the places can be broadcast.
    places = df.sparkSession.sparkContext.broadcast(_places(configurations(histogram, size)))
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def place(batches):
        length, first, each, sequence, offset = places.value.T
        key = (length << 44) + first
        for b in batches:
            own, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            at = np.searchsorted(key, (own << 44) + rank, "right") - 1
            times, nth = np.divmod(rank - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(n) for n in names), pa.array(sequence[at] + times), pa.array(offset[at] + nth * own)],
                names=[*names, "sequence_id", "offset"],
            )

    ranked = _ranked(pieces, id_col).select(*names, "rank")
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir))
