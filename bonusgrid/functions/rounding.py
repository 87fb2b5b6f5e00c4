"""Step rounding and null-skipping row minimum/maximum.

All money is double precision and every formula keeps the operation order of
the pricing rules: ``up(x) = ceil(x / step) * step`` and
``down(x) = floor(x / step) * step``. A missing or zero step gives null
(``try_divide``), never an error or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.when(~F.isnan(c), c)


def round_up(x: Column, step: Column) -> Column:
    """Round up to a multiple of a per-row step, in double arithmetic."""
    return F.ceil(F.try_divide(x, step)).cast("double") * step


def round_down(x: Column, step: Column) -> Column:
    """Round down to a multiple of a per-row step, in double arithmetic."""
    return F.floor(F.try_divide(x, step)).cast("double") * step


def row_min(*cols: Column) -> Column:
    """Row-wise minimum that skips nulls (null only if all are null)."""
    return F.least(*cols)


def row_max(*cols: Column) -> Column:
    """Row-wise maximum that skips nulls (null only if all are null)."""
    return F.greatest(*cols)
