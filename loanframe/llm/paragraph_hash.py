"""Fingerprints of documents as sums of paragraph hashes.

A fingerprint is the sum of one wide vector per paragraph, each number modulo a power of two.
The order of paragraphs therefore doesn't matter, and a paragraph is added to or taken out of a
stored fingerprint without reading the rest of the document (``plus``, ``minus``).

A paragraph's vector has two parts. The first holds its SHA-256 in eight numbers: documents with
the same paragraphs agree there, others practically never. The second adds one pseudo-random +1
or -1 for every sentence and place. Products of such sums estimate how many sentences two
documents share (``likeness``). Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_PLACES, EXACT_BITS = 8, 32
SKETCH_PLACES, SKETCH_BITS = 128, 16
# The bits of up to 127 hashes are counted in bytes, eight of them in one long, so no byte overflows.
_AT_ONCE = 127
_BYTES = 0x0101010101010101

PARAGRAPH_END = r"[\r\n]+"
SENTENCE_END = r"[.!?\r\n\x{3002}\x{FF01}\x{FF1F}]+\s*"


def _parts(text: Column, ends: str) -> Column:
    """The pieces of a text between matches of ``ends``, without blank ones."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), ends), lambda s: F.trim(s, F.lit(" \t")) != "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + of(v))


def _exact(digests: Column) -> Column:
    """Sums of the digests' eight numbers of 32 bits."""
    number = lambda i: lambda digest: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    return F.array(*(_total(digests, number(i)) % (1 << EXACT_BITS) for i in range(EXACT_PLACES)))


def _bit_counts(hashes: Column) -> Column:
    """For each of 64 bits, how many of the hashes have it set."""
    every_eighth = lambda bit: lambda h: F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_BYTES))
    counted = lambda some: F.array(*(_total(some, every_eighth(bit)) for bit in range(8)))
    unpacked = lambda packed: F.flatten(F.transform(packed, lambda x: F.array(*(F.shiftright(x, 8 * i).bitwiseAND(F.lit(255)) for i in range(8)))))
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(_AT_ONCE))
    parts = F.transform(starts, lambda start: unpacked(counted(F.slice(hashes, start, _AT_ONCE))))
    return F.aggregate(parts, F.array_repeat(F.lit(0).cast("long"), 64), lambda acc, part: F.zip_with(acc, part, lambda x, y: x + y))


def _sketch(hashes: Column) -> Column:
    """For each bit, how often it is set less how often it isn't."""
    return F.transform(_bit_counts(hashes), lambda count: F.pmod(2 * count - F.size(hashes), F.lit(1 << SKETCH_BITS)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as an array of EXACT_PLACES + SKETCH_PLACES longs, each at least 0.

    Paragraphs are lines; blank lines don't count.
    A null, empty or blank text has a fingerprint of zeros.
    """
    text = F.col(text) if isinstance(text, str) else text
    digests = F.transform(_parts(text, PARAGRAPH_END), lambda p: F.sha2(p, 256))
    hashed = lambda seed: lambda sentence: F.xxhash64(F.lit(seed), sentence)
    sketches = lambda sentences: F.concat(
        *(_with(F.transform(sentences, hashed(seed)), _sketch) for seed in range(SKETCH_PLACES // 64))
    )
    return F.concat(_with(digests, _exact), _with(_parts(text, SENTENCE_END), sketches))


def _combined(a: Column, b: Column, sign: int) -> Column:
    powers = F.array(*[F.lit(1 << EXACT_BITS)] * EXACT_PLACES, *[F.lit(1 << SKETCH_BITS)] * SKETCH_PLACES)
    return F.zip_with(F.zip_with(a, b, lambda x, y: x + sign * y), powers, lambda x, power: F.pmod(x, power))


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of a document that holds the paragraphs of both."""
    return _combined(a, b, 1)


def minus(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` when the paragraphs of ``b`` are taken out."""
    return _combined(a, b, -1)


def likeness(a: Column, b: Column) -> Column:
    """About the share of sentences that two fingerprints have in common, from 0 to 1; exactly 1 if they are equal.

    The error is about 0.09 (one over the root of SKETCH_PLACES). A text without words is like none but its equals.
    """
    half = 1 << (SKETCH_BITS - 1)
    real = lambda x: F.when(x >= half, x - 2 * half).otherwise(x).cast("double")
    tail = lambda fp: F.transform(F.slice(fp, EXACT_PLACES + 1, SKETCH_PLACES), real)
    pairs = F.zip_with(tail(a), tail(b), lambda x, y: F.struct((x * y).alias("both"), (x * x + y * y).alias("all")))
    start = F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("all"))
    add = lambda acc, p: F.struct((acc["both"] + p["both"]).alias("both"), (acc["all"] + p["all"]).alias("all"))
    share = F.aggregate(pairs, start, add, lambda acc: F.when(acc["all"] > 0, 2 * acc["both"] / acc["all"]).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def as_text(fp: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    digits = lambda places, width: F.array_join(F.transform(places, lambda x: F.lpad(F.hex(x), width, "0")), "")
    exact = digits(F.slice(fp, 1, EXACT_PLACES), EXACT_BITS // 4)
    return F.lower(F.concat(exact, digits(F.slice(fp, EXACT_PLACES + 1, SKETCH_PLACES), SKETCH_BITS // 4)))
