"""Running aggregates per key that stay parallel under key skew.

A window shuffles all rows of a key to one task. To avoid that bottleneck, hot keys are detected
from a sample and range-partitioned into slices. The window runs on each slice separately, and the
result is combined with a carry: the aggregate of all preceding slices. If there are no hot keys,
a regular window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.functions.logic import any_of
from martwright.functions.names import ColumnOrName, Names, as_column, as_list, packed
from martwright.operators.hot_keys import HotKeys
from martwright.operators.joins import salted_join, null_safe_join
from martwright.operators.sampling import sorted_array_literal, with_range_index

_SLICE = "_slice"
_TIE_BREAK = "_tie_break"


class FrameExtent(Enum):
    """The window frame of an aggregate, relative to the current row."""

    BEFORE = "the rows before it, ties in any order"
    THROUGH = "the rows up to it, and all rows tied with it"
    WHOLE = "all rows"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. ``combine`` merges two partial results, either of which may be null."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    span: FrameExtent

    @classmethod
    def sum(cls, value: ColumnOrName, span: FrameExtent) -> RunningAggregate:
        return cls(
            F.sum,
            lambda left, right: F.coalesce(left + right, left, right),
            value,
            span,
        )

    @classmethod
    def min(cls, value: ColumnOrName, span: FrameExtent) -> RunningAggregate:
        return cls(F.min, F.least, value, span)

    @classmethod
    def max(cls, value: ColumnOrName, span: FrameExtent) -> RunningAggregate:
        return cls(F.max, F.greatest, value, span)


type Measures = Mapping[str, RunningAggregate]


def with_running_aggregates(
    df: DataFrame,
    keys: Names,
    order_by: Names,
    measures: Measures,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates per key in ascending order, nulls first. Null keys form one group.

    ``hot_keys`` only affects load balancing. It may be computed from a cheaper DataFrame or a prefix of ``order_by``.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    if hot_keys is None:
        hot_keys = HotKeys.find(df, keys, order_by)
    if not hot_keys:
        return df.withColumns(_window_expressions(keys, order_by, measures))
    if not hot_keys.has_large_tie:
        return _with_sliced_aggregates(df, keys, order_by, measures, hot_keys)
    if peer_measures := {
        name: measure
        for name, measure in measures.items()
        if measure.span is not FrameExtent.BEFORE
    }:
        df = _with_peer_aggregates(df, keys, order_by, peer_measures)
    if preceding_measures := {
        name: measure
        for name, measure in measures.items()
        if measure.span is FrameExtent.BEFORE
    }:
        df = _with_tie_breaker(df, keys, order_by, preceding_measures)
    return df


def with_sequence_number(
    df: DataFrame,
    keys: Names,
    order_by: Names,
    name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a row number within each key, starting at 1."""
    counted = with_running_aggregates(
        df,
        keys,
        order_by,
        {name: RunningAggregate.sum(F.lit(1), FrameExtent.BEFORE)},
        hot_keys,
    )
    return counted.withColumn(name, F.zeroifnull(name) + 1)


def _window_spec(
    partition_by: list[str], order_by: list[str], span: FrameExtent
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    if span is FrameExtent.THROUGH:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(
        Window.unboundedPreceding,
        -1 if span is FrameExtent.BEFORE else Window.unboundedFollowing,
    )


def _window_expressions(
    partition_by: list[str], order_by: list[str], measures: Measures
) -> dict[str, Column]:
    return {
        name: measure.aggregate(measure.value).over(
            _window_spec(partition_by, order_by, measure.span)
        )
        for name, measure in measures.items()
    }


def _aggregate_measures(
    df: DataFrame, group_by: list[str], measures: Measures
) -> DataFrame:
    return df.groupBy(*group_by).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )


def _with_sliced_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    measures: Measures,
    hot_keys: HotKeys,
) -> DataFrame:
    sliced = with_range_index(
        df, _SLICE, hot_keys.position, hot_keys.cuts, where=hot_keys.is_hot
    )
    windowed = sliced.withColumns(
        _window_expressions([*keys, _SLICE], order_by, measures)
    )

    carry_columns, result_columns = {}, {}
    for name, measure in measures.items():
        is_unbounded = measure.span is FrameExtent.WHOLE
        carry_name = f"_carry_{name}"
        carry_columns[carry_name] = measure.aggregate(name).over(
            _window_spec(
                keys,
                [_SLICE],
                FrameExtent.WHOLE if is_unbounded else FrameExtent.BEFORE,
            )
        )
        combined = (
            F.coalesce(carry_name, name)
            if is_unbounded
            else measure.combine(F.col(carry_name), F.col(name))
        )
        result_columns[name] = combined.cast(windowed.schema[name].dataType)
    slice_aggregates = _aggregate_per_slice(sliced, keys, measures, hot_keys)
    # There is one row per slice, so the number of range boundaries limits the broadcast size.
    carries = F.broadcast(slice_aggregates.withColumns(carry_columns).drop(*measures))

    return (
        null_safe_join(windowed, carries, [*keys, _SLICE], "left")
        .withColumns(result_columns)
        .drop(_SLICE, *carry_columns)
    )


def _aggregate_per_slice(
    sliced: DataFrame, keys: list[str], measures: Measures, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate each slice of the hot keys. Only rows with a non-null value are read; the boundaries supply other slices."""
    has_value = any_of(F.isnotnull(measure.value) for measure in measures.values())
    value_columns = [
        as_column(measure.value).alias(name) for name, measure in measures.items()
    ]
    non_null_rows = sliced.where(hot_keys.is_hot & has_value).select(
        *keys, _SLICE, *value_columns
    )

    boundary_array = sorted_array_literal(
        hot_keys.cuts, sliced.select(*hot_keys.position).schema
    )
    indexed_boundaries = sliced.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(boundary_array).alias("_index", "_cut")
    )
    adjacent_slices = indexed_boundaries.selectExpr(
        "_cut.*", f"explode(array(_index, _index + 1)) AS {_SLICE}"
    )

    all_slices = non_null_rows.unionByName(
        adjacent_slices.select(*keys, _SLICE), allowMissingColumns=True
    )
    return _aggregate_measures(
        all_slices, [*keys, _SLICE], _rebind_to_output_columns(measures)
    )


def _rebind_to_output_columns(measures: Measures) -> Measures:
    return {name: replace(measure, value=name) for name, measure in measures.items()}


def _with_peer_aggregates(
    df: DataFrame, keys: list[str], order_by: list[str], measures: Measures
) -> DataFrame:
    """Compute the aggregates once per peer group and join them back, since tied rows share the same result."""
    peer_groups = _aggregate_measures(df, [*keys, *order_by], measures)
    results = _with_sliced_aggregates(
        peer_groups,
        keys,
        order_by,
        _rebind_to_output_columns(measures),
        HotKeys.find(peer_groups, keys, order_by),
    )
    join_key = packed([*keys, *order_by]).alias("_tie")
    return salted_join(
        df.select("*", join_key), results.select(join_key, *measures), "_tie"
    ).drop("_tie")


def _with_tie_breaker(
    df: DataFrame, keys: list[str], order_by: list[str], measures: Measures
) -> DataFrame:
    """Compute the aggregates with a random tie-breaker, materialized so that task retries see the same order."""
    df = materialized(df.withColumn(_TIE_BREAK, F.rand()))
    order_by = [*order_by, _TIE_BREAK]
    return _with_sliced_aggregates(
        df, keys, order_by, measures, HotKeys.find(df, keys, order_by)
    ).drop(_TIE_BREAK)
