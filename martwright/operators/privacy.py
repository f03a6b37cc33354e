"""Pseudonymization and masking of personal data before a table is shared."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.names import Names, as_list, quoted


@dataclass(frozen=True)
class MaskingPolicy:
    """A column masking rule. ``mask`` takes the quoted column name and returns the masking SQL expression."""

    table: str
    column: str
    mask: Callable[[str], str]


def masked_columns(
    table: str, columns: Sequence[str], policies: Iterable[MaskingPolicy]
) -> list[str]:
    """Return a table's select list with its masking policies applied, for use in a view or ``selectExpr``."""
    masks = {policy.column: policy.mask for policy in policies if policy.table == table}
    _require_columns(masks, columns)
    return [
        (
            f"{masks[name](quoted(name))} AS {quoted(name)}"
            if name in masks
            else quoted(name)
        )
        for name in columns
    ]


def hash_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Replace each given column with its MD5 hash, named ``<column>_hash``.

    The hash is unsalted so that it still works as a join key across shared tables. It obscures
    the raw value, but does not protect against a dictionary attack.
    """
    hash_exprs = {
        name: f"md5(CAST({quoted(name)} AS string)) AS {quoted(name + '_hash')}"
        for name in as_list(columns)
    }
    _require_columns(hash_exprs, df.columns)
    return df.selectExpr(*(hash_exprs.get(name, quoted(name)) for name in df.columns))


def _require_columns(protected: Collection[str], columns: Sequence[str]) -> None:
    """Raise if a protected column is missing, so that a typo cannot leave the real column exposed."""
    if missing := [name for name in protected if name not in columns]:
        raise ValueError(f"Cannot protect columns that the table lacks: {missing}.")
