"""Credentials in whole texts: fixed patterns plus random-looking strings.

Everything runs as DataFrame expressions. Patterns find assignments, access keys and long
hexadecimal strings. Any other long run of key characters that holds a digit is judged by
two character Markov models, one of random strings and one of ordinary identifiers: it is
reported if the log-likelihood ratio says it is random. Both models are counted from
labelled samples; only their table of at most 128 x 128 ratios reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.text_rows import documents, spare_name

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_MIN_VALUE = 12
# Greedy runs of one character class: a run of at least the least length is found whole, a shorter one never.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Long runs of key characters with a digit; the look-behind lets a run start only at its beginning.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# Nats by which "random" must beat "identifier".
MIN_LOG_RATIO = 12.0
ALPHABET = 128
BLOCK = 128

# Common parts of names in source code and configuration, for samples of ordinary identifiers.
NAME_PARTS = (
    "user account customer order item price total count index value name type status state date time start end first last "
    "next page size list map set get put load save read write file path folder image video report daily monthly test data "
    "config server client request response session cache queue worker task event handler message version release build "
    "update delete create default public internal network service model table column row key id number code address"
).split()


def identifier_samples(spark: SparkSession, n: int = 20_000) -> DataFrame:
    """(text, is_random): n labelled strings, half random (hex, base64, base32-like), half names with numbers and dates."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    part = lambda i: F.element_at(F.array(*map(F.lit, NAME_PARTS)), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(NAME_PARTS))).cast("int") + 1)
    number = lambda i, top: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(top)).cast("string")
    base64 = F.translate(F.base64(F.unhex(digest)), "\r\n", "")
    random = F.array(F.substring(digest, 1, 40), F.substring(base64, 1, 40), F.upper(F.substring(F.translate(base64, "+/=", "XYZ"), 1, 32)))
    dated = F.concat(F.lit("20"), F.lpad(number(7, 40), 2, "0"), F.lit("-"), F.lpad(number(8, 12), 2, "0"), F.lit("-"), F.lpad(number(9, 28), 2, "0"))
    camel = F.concat(part(1), F.initcap(part(2)), F.initcap(part(3)), number(4, 100))
    names = F.array(F.concat_ws("_", part(1), part(2), part(3), number(4, 1000)), F.concat_ws("-", part(1), part(2), dated), camel, F.concat_ws("/", part(1), part(2), part(3), number(5, 100_000)))
    pick = lambda options: F.element_at(options, F.pmod(F.expr("id div 2"), F.size(options)).cast("int") + 1)
    return spark.range(n).select(F.when(F.col("id") % 2 == 0, pick(random)).otherwise(pick(names)).alias("text"), (F.col("id") % 2 == 0).alias("is_random"))


def _codes(text: Column) -> Column:
    """ASCII codes of the characters; other characters count as code 0."""
    return F.transform(F.split(text, ""), lambda c: F.when((F.length(c) > 0) & (F.ascii(c) < ALPHABET), F.ascii(c)).otherwise(0))


def fit_markov_ratio(samples: DataFrame) -> list[float]:
    """log P(next | previous, random) - log P(next | previous, identifier) for all pairs of ASCII codes, row by row.

    ``samples`` has text and is_random; null texts are skipped. Counts are smoothed by half a
    character, so unseen pairs have a finite ratio; without samples every ratio is 0.
    """
    codes = samples.where("text is not null and is_random is not null").select("is_random", _codes(F.col("text")).alias("c"))
    pairs = codes.select("is_random", F.explode(F.arrays_zip(F.concat(F.array(F.lit(0)), "c").alias("a"), F.col("c").alias("b"))).alias("p"))
    rows = pairs.where("p.b is not null").groupBy("is_random", "p.a", "p.b").count().collect()
    counts = {kind: [[0.5] * ALPHABET for _ in range(ALPHABET)] for kind in (True, False)}
    for kind, a, b, n in rows:
        counts[kind][a][b] += n
    sums = {kind: [sum(row) for row in counts[kind]] for kind in counts}
    return [
        math.log(counts[True][a][b] / sums[True][a]) - math.log(counts[False][a][b] / sums[False][a])
        for a in range(ALPHABET) for b in range(ALPHABET)
    ]


def log_ratio(text: Column, ratios: list[float]) -> Column:
    """Summed log-likelihood ratio of a string's characters, each given the one before."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")  # folded to one literal
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.element_at(table, acc["last"] * ALPHABET + c + 1)).alias("sum"))
    return F.aggregate(_codes(text), start, step, lambda acc: acc["sum"])


def _found(text: Column, pattern: str, kind: str, length: Column | None = None) -> Column:
    """Array of (start, kind_no, end, value) of a pattern's matches, in code points.

    ``split`` gives the texts between matches, so positions are running sums of lengths.
    """
    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = every if length is None else F.regexp_extract_all(text, F.lit(pattern), length)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), every.alias("hit"), judged.alias("value"))
    span = "array<struct<start:int,kind_no:int,end:int,value:string>>"

    def step(acc, p):
        begin = acc["at"] + F.length(p["gap"])
        end = begin + F.coalesce(F.length(p["hit"]), F.lit(0))
        new = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(p["hit"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(new))).alias("spans"))

    # Appending copies an array, so spans are gathered in blocks: time then grows with the matches, not their square.
    block = lambda parts, acc, i: F.aggregate(F.slice(parts, i, BLOCK), F.struct(acc["at"].alias("at"), F.array().cast(span).alias("spans")), step)
    add = lambda acc: lambda done: F.struct(done["at"].alias("at"), F.concat(acc["blocks"], F.array(done["spans"])).alias("blocks"))
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("blocks"))
    found = once(parts, lambda parts: F.aggregate(
        F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), begin,
        lambda acc, i: once(block(parts, acc, i), add(acc)),
        lambda acc: F.flatten(acc["blocks"]),
    ))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(span))


def with_secrets(df: DataFrame, ratios: list[float], text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with an array column of (start, kind_no, end), ordered by start, then kind.

    Pattern matches are always kept; a random-looking string is added where it overlaps none
    of them. A null or empty text has no secrets; a text without any costs one pass per pattern.
    """
    text = F.coalesce(df[text_col], F.lit(""))
    assigned, known, other = (spare_name(df, name) for name in ("_assigned", "_base", "_other"))
    more = df.withColumns({
        assigned: F.filter(_found(text, ASSIGN, "assign", F.lit(2)), lambda s: F.length(s["value"]) >= ASSIGN_MIN_VALUE),
        known: F.concat(_found(text, ACCESS, "access"), _found(text, HEX, "hex")), other: _found(text, CANDIDATE, "random"),
    })
    random = F.filter(
        other,
        # A key or hexadecimal string that touches the span lies inside it; only assignments can reach beyond.
        lambda s: ~s["value"].rlike(f"{ACCESS}|{HEX}") & ~F.exists(assigned, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & (log_ratio(s["value"], ratios) > MIN_LOG_RATIO),
    )
    spans = F.array_sort(F.transform(F.concat(assigned, known, random), lambda s: F.struct(s["start"], s["kind_no"], s["end"])))
    return more.withColumn(into, spans).drop(assigned, known, other)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind_no"] + 1), s["start"], s["end"])), ",")


def find_secrets(df: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, count per pattern, digest of the pattern spans, all spans) for every row.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by commas. Repeated
    rows are scanned each on its own; other columns are ignored; an empty table gives no rows.
    """
    found = with_secrets(df.select(df[id_col].alias("_id"), df[text_col].alias("_text")), ratios, "_text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind_no"] < KINDS.index("random"))
    return found.select(
        F.col("_id").alias(id_col), *map(count, KINDS[:3]), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )


def redact_secrets(df: DataFrame, ratios: list[float], text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``df`` with every secret in its text replaced by ``mark``; overlapping spans become one mark. Null texts stay null."""
    spans = spare_name(df, "_spans")
    found = with_secrets(df, ratios, text_col, spans)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc, s):
        fresh = s["start"] >= acc["at"]
        added = F.concat(acc["out"], F.substring(text_col, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, added).otherwise(acc["out"]).alias("out"))

    clean = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(F.col(text_col), acc["at"] + 1, F.length(text_col))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(F.col(text_col))).drop(spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, data_dir), fit_markov_ratio(identifier_samples(spark)))
