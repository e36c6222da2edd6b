"""Table scans and job outputs."""

from loanframe.sources.tables import (
    APPLICANT_TABLES,
    DETAIL_TABLES,
    applicants,
    nan_to_null,
    read_table,
    table_path,
)

__all__ = ["APPLICANT_TABLES", "DETAIL_TABLES", "applicants", "nan_to_null", "read_table", "table_path"]
