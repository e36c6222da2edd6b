"""Null-safe row expressions.

Rules kept everywhere: a division by zero or by null gives null (never an error or an
infinity); a row sum skips nulls and is 0 when all are null; a row mean is null when
nothing is present; a comparison with null is false for flags.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day offsets at or above this value mean "no value".
DAY_SENTINEL = 365243

# Credit statuses reported by other lenders, in their canonical spelling and ordinal order.
BUREAU_STATUSES = ("Closed", "Active", "Sold", "Bad debt", "UNK")

# Decision statuses of previous applications.
PREV_STATUSES = ("Approved", "Canceled", "Refused", "Unused offer")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def snake(value: str) -> str:
    """Column-name form of a category value: lower case, runs of other characters become '_'."""
    return re.sub(r"[^0-9a-z]+", "_", value.strip().lower()).strip("_")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or null, or num is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def null_count(columns: Iterable[Column | str]) -> Column:
    """How many of the columns are null in this row (int)."""
    parts = [_c(c).isNull().cast("int") for c in columns]
    return reduce(lambda a, b: a + b, parts, F.lit(0))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum over the columns with null counted as 0."""
    parts = [F.coalesce(_c(c), F.lit(0)) for c in columns]
    return reduce(lambda a, b: a + b, parts)


def row_mean(columns: Iterable[Column | str]) -> Column:
    """Mean over the non-null columns; null when all are null."""
    cols = list(columns)
    present = reduce(lambda a, b: a + b, [_c(c).isNotNull().cast("int") for c in cols])
    return F.try_divide(row_sum(cols).cast("double"), present.cast("double"))


def flag_gt(col: Column | str, threshold: float = 0) -> Column:
    """1 when col > threshold, else 0 (also for null)."""
    return F.coalesce((_c(col) > F.lit(threshold)).cast("int"), F.lit(0))


def trimmed(col: Column | str) -> Column:
    """Text without surrounding white space: blanks, tabs and line ends."""
    return F.btrim(_c(col), F.lit(" \t\n\r\f\v"))


def folded(col: Column | str) -> Column:
    """Text trimmed of surrounding white space and lower-cased, for case-blind matching."""
    return F.lower(trimmed(col))


def in_folded(col: Column | str, values: Iterable[str]) -> Column:
    """True when the folded text equals one of ``values`` (compared folded)."""
    return folded(col).isin([v.strip().lower() for v in values])


def canonical_status(col: Column | str, spellings: Iterable[str] = BUREAU_STATUSES, keep_other: bool = True) -> Column:
    """Canonical spelling of a status matched case-blind after trimming.

    A value that matches none stays as it is when ``keep_other``, else becomes null.
    """
    key = folded(col)
    expr = None
    for s in spellings:
        cond = key == F.lit(s.lower())
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    other = _c(col) if keep_other else F.lit(None).cast("string")
    return expr.otherwise(other)


def recode(col: Column | str, mapping: Mapping[str, int], on_unknown: str = "error", fold: bool = True) -> Column:
    """Dictionary recode of text to int; null stays null.

    ``on_unknown='error'`` makes the task fail on a value outside the mapping,
    ``'null'`` turns it into null.
    """
    key = folded(col) if fold else _c(col)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k.lower() if fold else k), F.lit(v))])
    code = F.element_at(lookup, key) if mapping else F.lit(None).cast("int")
    known = F.map_contains_key(lookup, key)
    if on_unknown == "error":
        failure = F.raise_error(F.concat(F.lit("unknown value in recode: "), _c(col).cast("string")))
        return F.when(_c(col).isNull(), F.lit(None).cast("int")).when(known, code.cast("int")).otherwise(
            failure.cast("int")
        )
    if on_unknown == "null":
        return F.when(known, code.cast("int"))
    raise ValueError(f"on_unknown must be 'error' or 'null', not {on_unknown!r}")
