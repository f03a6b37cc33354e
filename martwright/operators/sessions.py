"""Sessionization and funnel analysis of event data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.frames import cached
from martwright.functions.logic import case_when
from martwright.functions.names import Names, as_list, quoted
from martwright.operators.hot_keys import HotKeys, get_sample_fraction
from martwright.operators.sampling import with_range_index

_MICROSECOND = timedelta(microseconds=1)


def sessionize(
    events: DataFrame,
    keys: Names,
    time_col: str,
    max_gap: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's events into one row per session. A pause longer than ``max_gap`` starts a new session.

    Returns ``session_number``, ``started_at``, ``ended_at`` and, for each entry of ``counts``, the
    number of events that match its condition. Events with a null timestamp are dropped.

    Events in the same time block of length ``max_gap`` always share a session, so they are
    pre-aggregated before the shuffle. The window then processes one row per block, so its size is
    bounded by the time range regardless of how many events a key has.
    """
    keys = as_list(keys)
    blocks = (
        _with_block(events, time_col, max_gap)
        .groupBy(*keys, "_block")
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        )
    )
    return (
        _with_session_number(blocks, keys, max_gap)
        .groupBy(*keys, "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def session_progress(
    events: DataFrame,
    keys: Names,
    time_col: str,
    max_gap: timedelta,
    step_col: str,
    num_steps: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session with ``started_at`` and ``reached``, the number of funnel steps completed in order.

    ``step_col`` holds an event's funnel step (1 to ``num_steps``), if any. Tied timestamps count as in order.

    Events are shuffled once, by key and time block of length ``max_gap``, which spreads a hot key across tasks,
    and each block is reduced to one row. A block too large for one task is first split into slices.
    ``like`` is a cheaper DataFrame with similar keys and timestamps, sampled instead to detect these hot blocks.
    """
    keys = as_list(keys)
    origin_cols = {step: f"_origin_{step}" for step in range(1, num_steps + 1)}

    def advance_funnel(reached: Column, block: Column) -> Column:
        is_reachable = {
            step: block[origin_col] <= reached + 1
            for step, origin_col in reversed(origin_cols.items())
        }
        return F.greatest(reached, case_when(is_reachable, 0))

    block_keys = [*keys, "_block"]
    block_events = _with_block(events, time_col, max_gap).select(
        *block_keys, time_col, step_col
    )
    hot_blocks = _find_hot_blocks(
        _with_block(like or events, time_col, max_gap), block_keys, time_col
    )
    if hot_blocks.has_large_tie:
        # Range boundaries cannot split tied timestamps, so deduplicate: one event per step and timestamp is enough.
        block_events = block_events.distinct()
    if hot_blocks:
        block_events = with_range_index(
            block_events,
            "_slice",
            hot_blocks.position,
            hot_blocks.cuts,
            hot_blocks.is_hot,
        )
        block_keys = [*block_keys, "_slice"]

    blocks = _progress_per_block(
        block_events, block_keys, time_col, step_col, origin_cols
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("started_at", *origin_cols.values()))
    )
    return (
        _with_session_number(blocks, keys, max_gap, order_by=block_keys[len(keys) :])
        .groupBy(*keys, "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.aggregate(sorted_blocks, F.lit(0), advance_funnel).alias("reached"),
        )
    )


def _find_hot_blocks(
    events: DataFrame, block_keys: list[str], time_col: str
) -> HotKeys:
    """Detect hot blocks from a sample, which is also used to estimate the row count and avoid a full count."""
    fraction = get_sample_fraction(events.sparkSession)
    with cached(
        events.select(*block_keys, time_col).sample(fraction, seed=0)
    ) as sample:
        return HotKeys.find_each(
            sample, [(block_keys, time_col)], round(sample.count() / fraction), fraction
        )[0]


def _progress_per_block(
    events: DataFrame,
    block_keys: list[str],
    time_col: str,
    step_col: str,
    origin_cols: dict[int, str],
) -> DataFrame:
    """Return one row per block with each step's origin: the lowest step that starts an in-order sequence up to it.

    For example, with steps 2, 3, 1 the origin of step 3 is 2, so a session already at step 1 advances to step 3.
    """
    window = Window.partitionBy(*block_keys).orderBy(time_col, step_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_origin = F.lit(None)
    events = events.withColumns(
        {
            "_first": F.min(time_col).over(running_window),
            "_next": F.lead(time_col).over(window),
        }
    )
    for step, origin_col in origin_cols.items():
        event_origin = F.when(
            F.col(step_col) == step, F.coalesce(prev_origin, F.lit(step))
        )
        events = events.withColumn(origin_col, F.min(event_origin).over(running_window))
        prev_origin = F.col(origin_col)
    time_bounds = F.col("_first").alias("started_at"), F.col(time_col).alias("ended_at")
    return events.where("_next IS NULL").select(
        *block_keys, *time_bounds, *origin_cols.values()
    )


def _with_block(events: DataFrame, time_col: str, max_gap: timedelta) -> DataFrame:
    max_gap_micros = max_gap // _MICROSECOND
    if max_gap_micros <= 0:
        raise ValueError("The pause must be positive.")
    epoch_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {quoted(time_col)})"
    )
    timestamped_events = events.where(F.isnotnull(time_col)).withColumn(
        "_micros", F.expr(epoch_micros)
    )
    return timestamped_events.withColumn(
        "_block", F.expr(f"_micros - pmod(_micros, {max_gap_micros})")
    )


def _with_session_number(
    blocks: DataFrame, keys: list[str], max_gap: timedelta, order_by: Names = "_block"
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*as_list(order_by))
    gap = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(window), "started_at")
    flagged_blocks = blocks.withColumn(
        "_starts_session", F.coalesce(gap > max_gap // _MICROSECOND, F.lit(True))
    )
    return flagged_blocks.withColumn(
        "session_number", F.count_if("_starts_session").over(window)
    )
