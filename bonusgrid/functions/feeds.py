"""Feed names, feed tags, business dates and export-date normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Europe/Berlin"

# Customer groups recognised in a feed archive's name, in priority order.
TARGET_GROUPS = ["Gewerbe", "Privat", "Heiz"]


def feed_name(archive: Column) -> Column:
    """The feed of an archive: its name without the ``.zip`` suffix."""
    return F.regexp_replace(archive, r"\.zip$", "")


def feed_type(name: Column) -> Column:
    """``Strom`` if the name contains it, else ``Gas`` (case-sensitive)."""
    return F.when(name.contains("Strom"), F.lit("Strom")).otherwise(F.lit("Gas"))


def calculation_commodity(marketdata_ending: Column) -> Column:
    """Commodity of a calculation: ``Strom`` if its feed name starts with it."""
    return F.when(marketdata_ending.startswith("Strom"), F.lit("Strom")).otherwise(F.lit("Gas"))


def target_group(name: Column) -> Column:
    """The first customer group the name contains, else null."""
    expr = F.lit(None).cast("string")
    for group in reversed(TARGET_GROUPS):
        expr = F.when(name.contains(group), F.lit(group)).otherwise(expr)
    return expr


def prices_net(name: Column) -> Column:
    """True for business feeds, false for private and heating feeds, else null."""
    return (
        F.when(name.contains("Gewerbe"), F.lit(True))
        .when(name.contains("Privat") | name.contains("Heiz"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def business_date(ts: Column) -> Column:
    """Calendar date of an instant on the Berlin clock, daylight saving included.

    Independent of the session time zone: the instant is first rendered as
    wall time in the session zone, then converted from there to Berlin.
    """
    wall = F.convert_timezone(None, F.lit(BUSINESS_TZ), ts.cast("timestamp_ntz"))
    return F.to_date(wall)


# day.month.year with one- or two-digit day and month and a four-digit year.
EXPORT_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def normalize_export_date(raw: Column) -> Column:
    """``d.m.yyyy`` text to ``yyyyMMdd`` text; impossible or malformed gives null."""
    parsed = F.when(raw.rlike(EXPORT_DATE_PATTERN), F.try_to_date(raw, "d.M.yyyy"))
    return F.date_format(parsed, "yyyyMMdd")
