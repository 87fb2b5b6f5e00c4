"""Turning consumption points into contiguous bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_bands(df: DataFrame, keys: Sequence[str], start: str, end: str, tie_order: Sequence[str] = ()) -> DataFrame:
    """Each row's ``end`` becomes the next row's ``start`` minus 1 within its key
    group, ordered by ``start`` then ``tie_order``; the last row keeps its end.

    Bands therefore bridge dropped points, and of two rows tied on ``start``
    the first gets ``start - 1`` as its end. One window, linear in the group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(),
                                          *[F.col(c).asc_nulls_first() for c in tie_order])
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.coalesce(nxt - F.lit(1), F.col(end)))
