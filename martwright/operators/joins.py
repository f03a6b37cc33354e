"""Joins that handle skewed keys and null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import is_broadcast_by_spark
from martwright.functions.names import Names, as_list, quoted
from martwright.operators.hot_keys import HotKeys

SALTS_PER_SLICE = 4

_SALT = "_salt"
_CHILD_SALT = "_share_of_children"


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Names,
    how: str = "inner",
    spread_by: Names = (),
    like: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles key skew in ``rows``.

    Rows with a hot key are salted across tasks, and matching rows in ``other`` are replicated for
    each salt. Falls back to a regular join if Spark broadcasts ``other`` or there are no hot keys.

    Args:
        spread_by: Columns that vary within a key, used to distribute its rows more evenly.
        like: A cheaper DataFrame with a key distribution similar to ``rows``, used to detect hot keys.
        hot_keys: Precomputed hot keys, if available.
    """
    keys = as_list(keys)
    if is_broadcast_by_spark(other):
        return rows.join(other, keys, how)
    if hot_keys is None:
        hot_keys = HotKeys.find(like or rows, keys)
    if not hot_keys:
        return rows.join(other, keys, how)
    return (
        _with_salt(rows, hot_keys, spread_by)
        .join(_replicate_per_salt(other, hot_keys), [*keys, _SALT], how)
        .drop(_SALT)
    )


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Names,
    spread_by: Names = (),
    parents_like: DataFrame | None = None,
    children_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``salted_join`` that also handles key skew on the right side.

    ``spread_by`` names columns of ``children``. The two ``*_like`` DataFrames only affect load balancing.
    """
    keys, parents_like = as_list(keys), parents_like or parents
    if is_broadcast_by_spark(children):
        return parents.join(children, keys, "left")
    hot_keys = HotKeys.find((children_like or children).dropna(subset=keys), keys)
    if hot_keys and children_like:
        hot_keys = hot_keys.occurring_in(children)
    if not hot_keys:
        return salted_join(parents, children, keys, "left", like=parents_like)
    parents, parents_like, children = (
        side.withColumnRenamed(_SALT, _CHILD_SALT)
        for side in (
            _replicate_per_salt(parents, hot_keys),
            _replicate_per_salt(parents_like, hot_keys),
            _with_salt(children, hot_keys, spread_by),
        )
    )
    flagged_children = children.withColumn("_matched", F.lit(True))
    joined = salted_join(
        parents, flagged_children, [*keys, _CHILD_SALT], "left", like=parents_like
    )
    return joined.where(F.isnotnull("_matched") | ~hot_keys.is_hot).drop(
        _CHILD_SALT, "_matched"
    )


def prepare_for_skew_join(summary: DataFrame, keys: Names) -> DataFrame:
    """Prepare a per-key aggregate for skew join optimization by adaptive query execution (AQE).

    AQE splits a skewed join only if both sides come directly from a shuffle, but Spark would reuse
    the aggregate's output partitioning instead. Wrapping the key in a no-op expression hides that
    partitioning from the planner. This adds no cost when the aggregate is broadcast.
    """
    return summary.withColumns(
        {key: F.greatest(quoted(key), quoted(key)) for key in as_list(keys)}
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Names, like: DataFrame | None = None
) -> DataFrame:
    """Return rows whose key exists in ``other``. Null keys never match. See ``salted_join`` for ``like``."""
    return _filter_by_keys(df, other, keys, "left_semi", like)


def anti_join(df: DataFrame, other: DataFrame, keys: Names) -> DataFrame:
    """Return rows whose key is null or absent from ``other``."""
    return _filter_by_keys(df, other, keys, "left_anti")


def null_aware_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Apply SQL's ``key NOT IN (SELECT key FROM other)``, avoiding Spark's broadcast of ``other`` regardless of size.

    If ``other`` is empty, all rows are kept. Otherwise null keys are dropped, and a null in ``other`` drops all rows.
    """
    other_is_empty = ~other.exists()
    other_has_null = other.where(F.isnull(key)).exists()
    return anti_join(df, other, key).where(
        other_is_empty | (F.isnotnull(key) & ~other_has_null)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Names, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(as_list(keys))}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _filter_by_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Names,
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    distinct_keys = other.select(*as_list(keys)).distinct()
    return salted_join(df, distinct_keys, keys, how, like=like).select(
        *map(quoted, df.columns)
    )


def _with_salt(df: DataFrame, hot_keys: HotKeys, spread_by: Names) -> DataFrame:
    """Salt hot keys. The partition ID distributes even exact duplicates and, unlike a random salt, is stable on retry."""
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *as_list(spread_by)),
        SALTS_PER_SLICE * hot_keys.slices,
    )
    return df.withColumn(_SALT, F.zeroifnull(salt))


def _replicate_per_salt(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    max_salt = F.zeroifnull(SALTS_PER_SLICE * hot_keys.slices - 1)
    return df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
