"""Join operators: size-checked broadcast, null-safe equi-joins, forward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most bytes of (compressed) input that a side hinted for broadcasting may come from.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# Column metadata: for how many business dates a table repeats its configuration rows.
DATES = "dates"


def estimated_size(df: DataFrame) -> int:
    """Bytes of the inputs a plan reads, times the dates it repeats them for.

    Lookups keyed on configuration have about one row per configuration row and
    date, which Catalyst's own join estimate (a product of both sides) does not
    show. A checkpoint, an unknown source or an unknown number of dates counts as
    unbounded. Runs no job and no optimizer pass.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    read = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return read * max([1, *(field.metadata.get(DATES, 1) for field in df.schema.fields)])


def checked_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES,
                      bounded_by: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only when the size bound is within the limit.

    The bound is :func:`estimated_size` of ``df``, or of ``bounded_by`` when the
    caller knows ``df`` has at most one (narrower) row per row of it, e.g. a
    verdict per feed member derived from the much larger lines. Beyond the limit
    the plan is left alone: Spark plans a shuffle join, and adaptive execution
    can still switch to a broadcast once it has measured the real size.
    """
    bound = estimated_size(bounded_by if bounded_by is not None else df)
    return F.broadcast(df) if bound <= limit_bytes else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition in which null equals null on every key pair."""
    cond = F.lit(True)
    for lc, rc in pairs:
        cond = cond & left[lc].eqNullSafe(right[rc])
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where null equals null; keys appear once."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = null_safe_on(left, renamed, [(k, f"__r_{k}") for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    *,
    left_on: str,
    right_on: str,
    by: Sequence[tuple[str, str]] = (),
    right_order: Sequence[str] = (),
    keep: Sequence[str] | None = None,
    broadcast_right: bool = True,
) -> DataFrame:
    """Left as-of join, forward direction, no tolerance.

    Every left row gets the right row with the smallest ``right_on`` that is
    ``>=`` its ``left_on``, within equal ``by`` keys (null equals null). Among
    right rows with the same end, the first by ``right_order`` ascending,
    nulls first, wins. Left rows without a match keep null right columns, so
    the output has exactly one row per left row.

    Plan: the right side is reduced to one row per ``(by, end)`` and to one
    sorted array of ends per ``by`` group. Each left row looks up its end in
    that array and then takes the right row by plain equality, so both joins
    are equi-joins: nothing is compared pairwise and the left side is never
    sorted. The right side is a configuration table (bands of a rule set or
    cost model); both of its reduced forms are broadcast when small, else
    shuffled on the ``by`` keys, where adaptive execution splits skewed keys.
    """
    by = list(by)
    if not by:
        # A constant key keeps both lookups equi-joins (never a nested loop).
        left = left.withColumn("__all", F.lit(0))
        right = right.withColumn("__all", F.lit(0))
        by = [("__all", "__all")]
        out = asof_forward(left, right, left_on=left_on, right_on=right_on, by=by, right_order=right_order,
                           keep=keep if keep is not None else [c for c in right.columns if c != "__all"],
                           broadcast_right=broadcast_right)
        return out.drop("__all")
    right_by = [rc for _, rc in by]
    keep = list(keep) if keep is not None else [c for c in right.columns if c not in right_by]
    rank_window = Window.partitionBy(*[F.col(c) for c in right_by], F.col(right_on)).orderBy(
        *[F.col(c).asc_nulls_first() for c in right_order]
    )
    one_per_end = (
        right.where(F.col(right_on).isNotNull())
        .withColumn("__rn", F.row_number().over(rank_window))
        .where("__rn = 1")
        .select(*[F.col(c).alias(f"__b_{i}") for i, c in enumerate(right_by)], F.col(right_on).alias("__end"),
                *[F.col(c).alias(f"__k_{c}") for c in keep if c != right_on],
                *([F.col(right_on).alias(f"__k_{right_on}")] if right_on in keep else []))
    )
    ends = one_per_end.groupBy(*[f"__b_{i}" for i in range(len(by))]).agg(
        F.array_sort(F.collect_list("__end")).alias("__ends")
    )
    if broadcast_right:
        ends = checked_broadcast(ends)
        one_per_end_j = checked_broadcast(one_per_end)
    else:
        one_per_end_j = one_per_end

    cond = F.lit(True)
    for i, (lc, _) in enumerate(by):
        cond = cond & left[lc].eqNullSafe(ends[f"__b_{i}"])
    with_ends = left.join(ends, cond, "left")
    with_ends = with_ends.withColumn(
        "__match", F.try_element_at(F.filter("__ends", lambda e: e >= F.col(left_on)), F.lit(1))
    ).drop("__ends", *[f"__b_{i}" for i in range(len(by))])

    cond2 = with_ends["__match"] == one_per_end_j["__end"]
    for i, (lc, _) in enumerate(by):
        cond2 = cond2 & with_ends[lc].eqNullSafe(one_per_end_j[f"__b_{i}"])
    joined = with_ends.join(one_per_end_j, cond2, "left")
    return joined.drop("__match", "__end", *[f"__b_{i}" for i in range(len(by))]).withColumnsRenamed(
        {f"__k_{c}": c for c in keep}
    )
