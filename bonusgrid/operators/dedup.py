"""Ordered deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.operators.joins import join_null_safe
from bonusgrid.session import written_once


def unique_place(order: Column, row: Column) -> Column:
    """One number that sorts rows by ``order`` (a long below 2**50), then ``row``, a unique long."""
    return order.cast("decimal(19,0)") * F.lit(Decimal(2**63)) + row.cast("decimal(19,0)")


def keep_first(rows: DataFrame, keys: Sequence[str], place: Column) -> DataFrame:
    """The row with the smallest ``place`` per key; null keys compare equal.

    ``rows`` are read twice and should come from a stored table; ``place`` has no
    ties. First only keys and places are aggregated, a fixed-width minimum that
    Spark combines by hashing before it shuffles. Of the keys, those that occur
    more than once are then matched with the whole rows: where they are few, the
    rows don't move at all, else both sides are shuffled and a hot key is split.
    """
    keys = list(keys)
    placed = rows.withColumn("__place", place)
    repeated = placed.groupBy(*keys).agg(F.min("__place").alias("__first"), F.count("*").alias("__rows")).where(
        "__rows > 1").drop("__rows")
    joined = join_null_safe(placed, written_once(repeated, "repeated-keys"), keys, "left")
    return joined.where(F.col("__first").isNull() | (F.col("__place") == F.col("__first"))).select(*rows.columns)
