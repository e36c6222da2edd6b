import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanframe.llm.packing import TOKENIZER, WordEncoder, configurations, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.expandvars(TOKENIZER))


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_encoder_equals_the_tokenizer(tokenizer):
    rnd = random.Random(5)
    bits = ["don't", "IT'S", "'", "Straße", "x²y½3", "naïve", "§§", "a-b_c", "Ω", "ΑΣ", "İ", "é", "<|endoftext|>", "<|", " ", "\n\t", " ", "日本", "😀", "12345", "ªº", "\x1c", "­", "l'", "ll", "!!!"]
    texts = ["".join(rnd.choice(bits) + rnd.choice(["", " "]) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    for text, got in zip(texts, WordEncoder(TOKENIZER).encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("top", [30, 700, 2048])
def test_configurations_place_all_pieces_near_the_lower_bound(top):
    lengths = np.random.default_rng(top).integers(1, top + 1, 20_000)
    histogram = np.bincount(lengths, minlength=2049)
    plan = configurations(histogram, 2048)
    placed = np.zeros_like(histogram)
    for config, times in plan:
        assert sum(length * n for length, n in config.items()) <= 2048
        for length, n in config.items():
            placed[length] += n * times
    assert (placed == histogram).all()
    least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_packed_pieces_are_whole_and_gapless(spark, tokenizer):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["alpha", "beta,", "gamma"]) for _ in range(rnd.choice([0, 3, 40, 200]))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, "many words " * 2000), (7, texts[7]), (7, texts[7]), (None, "no id")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    got = pack_documents(df, size=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in rows:
        ids = ids_of(tokenizer, text)
        want[i] += [(a // 128, a, len(ids[a : a + 128]), zlib.crc32(ids[a : a + 128].tobytes())) for a in range(0, len(ids), 128)]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 128 + 1
    assert pack_documents(df.limit(0)).count() == 0
