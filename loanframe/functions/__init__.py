"""Row-level column expressions (null-safe arithmetic, flags, recodes)."""

from loanframe.functions.exprs import (
    BUREAU_STATUSES,
    DAY_SENTINEL,
    PREV_STATUSES,
    canonical_status,
    flag_gt,
    in_folded,
    folded,
    null_count,
    ratio,
    recode,
    row_mean,
    row_sum,
    snake,
)

__all__ = [
    "BUREAU_STATUSES",
    "DAY_SENTINEL",
    "PREV_STATUSES",
    "canonical_status",
    "flag_gt",
    "folded",
    "in_folded",
    "null_count",
    "ratio",
    "recode",
    "row_mean",
    "row_sum",
    "snake",
]
