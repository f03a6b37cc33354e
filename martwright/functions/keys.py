"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import ColumnOrName, as_column


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Build a deterministic 32-character hex key from the MD5 hash of the given columns.

    Values are length-prefixed before hashing, so ("ab", "c") differs from ("a", "bc")
    and null differs from an empty string.
    """
    if not cols:
        raise ValueError("A surrogate key needs at least one column.")
    string_cols = [as_column(col).cast("string") for col in cols]
    parts = [
        F.coalesce(F.concat(F.length(col).cast("string"), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    ]
    return F.md5(F.concat(*parts))
