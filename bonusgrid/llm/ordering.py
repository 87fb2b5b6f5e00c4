"""Positions and running totals in sorted groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.llm.common import stored


def numbered(rows: DataFrame, group: list[str], order: list[str], position: str = "position") -> DataFrame:
    """``rows`` with their 0-based ``position`` in their group (columns without nulls).

    A window would sort each group in one task. Here sampled ranges spread a
    group over many tasks; each range is numbered on its own, and what a group
    has in earlier ranges is added from a table with a row per group and range.
    """
    ranges = stored(
        rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
        .select("*", F.monotonically_increasing_id().alias("__row")), "ranges").withColumn(
        "__range", F.shiftright("__row", 33))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*group, "__range").agg(F.min("__row").alias("__first"), F.count("*").alias("__count")).select(
        *group, "__range", (F.coalesce(F.sum("__count").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    return ranges.join(starts, [*group, "__range"]).select(
        *[c for c in rows.columns], (F.col("__row") + F.col("__shift")).alias(position))


def running(rows: DataFrame, group: str, position: str, values: list[str], total: Callable[[Column], Column],
            add: Callable[[Column, Column], Column], backwards: bool = False, segment: int = 4096) -> DataFrame:
    """``rows`` with ``values`` (longs) replaced by their totals from the group's first row on,
    or from its last if ``backwards``, up to each row, by ``position``.

    Groups are cut into segments of ``segment`` positions, which are totalled
    apart; only later segments of long groups get a carry, from a short table.
    """
    def ordered(window, column: str):
        return window.orderBy(F.col(column).desc() if backwards else F.col(column))

    parts = rows.withColumn("__segment", F.floor(F.col(position) / segment))
    before = ordered(Window.partitionBy(group), "__segment").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.groupBy(group, "__segment").agg(*[total(F.col(v)).alias(v) for v in values]).select(
        group, "__segment", *[total(F.col(v)).over(before).alias(f"__{v}") for v in values]).where(
        F.col(f"__{values[0]}").isNotNull())
    inside = ordered(Window.partitionBy(group, "__segment"), position).rowsBetween(Window.unboundedPreceding, 0)
    totals = {v: add(total(F.col(v)).over(inside), F.coalesce(F.col(f"__{v}"), F.lit(0).cast("long"))) for v in values}
    return parts.join(carry, [group, "__segment"], "left").select(
        *[totals.get(c, F.col(c)).alias(c) for c in rows.columns])
