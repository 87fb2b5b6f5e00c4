"""Reading price-comparison feed members: header binding and typed line fields.

A member's header decides, by name and never by position, which field of a
line supplies each canonical column. Lines are split on ``;`` outside double
quotes (JVM-side), then the bound fields are
unquoted and typed. A line is malformed when its field count differs from its
header's or a numeric cell is not a number; one malformed line rejects its
whole member.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.functions import text as T
from bonusgrid.operators.joins import checked_broadcast

# Canonical column names and the header names that supply them, in order.
# "{b}" is the member's price basis, "brutto" or "netto".
CANONICAL_FIELDS = [
    ("consumption", "Verbrauchsstufe in kWh"),
    ("zip", "Postleitzahl"),
    ("city", "Ort"),
    ("households", "Anzahl Haushalte"),
    ("rank", "Platz"),
    ("provider", "Anbietername"),
    ("tariffName", "Tarifname"),
    ("priceSumNet", "Gesamtkosten ({b}) in EUR pro Jahr"),
    ("basicRate", "Grundpreis ({b}) in EUR pro Jahr"),
    ("kwhSum", "Verbrauchspreis ({b}) in EUR pro Jahr"),
    ("NCbonus", "Neukundenbonus in EUR ({b})"),
    ("Ibonus", "Sofortbonus in EUR ({b})"),
    ("kwhRate", None),  # the unit-rate column, see RATE_NAME_*
    ("date", "Exportdatum"),
]
GROSS_TOTAL = "Gesamtkosten (brutto) in EUR pro Jahr"
RATE_NAME_ELECTRICITY = "Arbeitspreis HT in ct/kWh ({b})"
RATE_NAME_OTHER = "Arbeitspreis in ct/kWh ({b})"
ELECTRICITY_MEMBER_MARK = "Strom_"

WHOLE_FIELDS = ["consumption", "households", "rank"]
DECIMAL_FIELDS = ["priceSumNet", "basicRate", "kwhSum", "NCbonus", "Ibonus", "kwhRate"]
TEXT_FIELDS = ["zip", "city", "provider", "tariffName", "date"]

# Stands in for a separator inside quotes while a quoted line is split; the
# feed is Windows-1252 text, which never holds U+0000.
_SHIELD = "\u0000"


def _with_basis(template: str, basis: Column) -> Column:
    head, tail = template.split("{b}")
    return F.concat(F.lit(head), basis, F.lit(tail))


def member_header_binding(feed_files: DataFrame) -> DataFrame:
    """Per member: whether it is data, its price basis, and the 1-based header
    position of each required name (null if absent), plus the missing names.

    Also carries ``header_width``, the number of header fields, for the
    line checks.
    """
    header_fields = F.split(F.col("header"), ";", -1)
    is_data = (~F.col("member").contains("/")) & F.col("member").endswith(".csv")
    basis = F.when(F.array_contains(header_fields, GROSS_TOTAL), F.lit("brutto")).otherwise(F.lit("netto"))
    with_basis = feed_files.select(
        "file_id", "delivery_id", "archive", "member", "delivered_at",
        is_data.alias("is_data"), basis.alias("basis"), header_fields.alias("__fields"),
    )
    rate = F.when(F.col("member").contains(ELECTRICITY_MEMBER_MARK), _with_basis(RATE_NAME_ELECTRICITY, F.col("basis"))) \
        .otherwise(_with_basis(RATE_NAME_OTHER, F.col("basis")))
    names = F.array(*[
        rate if header is None else (_with_basis(header, F.col("basis")) if "{b}" in header else F.lit(header))
        for _, header in CANONICAL_FIELDS
    ])
    return with_basis.select(
        "file_id", "delivery_id", "archive", "member", "delivered_at", "is_data", "basis",
        F.transform(names, lambda n: F.nullif(F.array_position("__fields", n), F.lit(0))).alias("positions"),
        F.filter(names, lambda n: ~F.array_contains("__fields", n)).alias("missing"),
        F.size("__fields").cast("bigint").alias("header_width"),
    )


def split_line(text: Column) -> Column:
    """Fields of a line, split on ``;`` outside double quotes, quotes kept.

    Quote state toggles at every ``"``, so the pieces between an odd and the
    next even quote are inside quotes: their separators are shielded before
    the split and restored after it (an unterminated quote runs to the end).
    Lines without a quote, nearly all of them, take a plain split.
    """
    pieces = F.split(text, '"', -1)
    shielded = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(";"), F.lit(_SHIELD))).otherwise(p)),
        '"',
    )
    quoted = F.transform(F.split(shielded, ";", -1), lambda f: F.replace(f, F.lit(_SHIELD), F.lit(";")))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ";", -1))


def classified_lines(feed_lines: DataFrame, binding: DataFrame) -> DataFrame:
    """Every line of a readable member (data, no missing column), typed.

    Columns: file_id, line_no, text, blank, reason (null for a good line,
    else ``field_count``, ``bad_integer`` or ``bad_number``, first that
    applies) and the 14 canonical fields. Copies of a (file_id, line_no) are
    not removed here.
    """
    readable = binding.where(F.col("is_data") & (F.size("missing") == 0)).select(
        "file_id", "positions", "header_width"
    )
    lines = feed_lines.join(checked_broadcast(readable), "file_id")
    # The 14 bound fields, unquoted, computed once as an array; a missing token
    # (empty, NA, ...) is already null here. Only lines that hold a quote, which
    # are few, pay for unquoting.
    def bound(read: Callable[[Column], Column]) -> Column:
        fields = F.transform("positions", lambda p: F.try_element_at("__fields", p.cast("int")))
        return F.transform(F.transform(fields, read), lambda t: F.when(~T.is_missing(t), t))

    tokenized = lines.select(
        "file_id", "line_no", "text", "header_width", "positions", split_line(F.col("text")).alias("__fields")
    ).select(
        "file_id", "line_no", "text",
        (F.size("__fields") != F.col("header_width")).alias("__bad_count"),
        F.when(F.col("text").contains('"'), bound(T.unquote)).otherwise(bound(lambda f: f)).alias("__toks"),
    )
    index = {name: i for i, (name, _) in enumerate(CANONICAL_FIELDS)}

    def tok(name: str) -> Column:
        return F.col("__toks")[index[name]]

    typed = {}
    for n in WHOLE_FIELDS:
        typed[n] = F.when(tok(n).rlike(T.WHOLE_NUMBER), tok(n).try_cast("bigint"))
    for n in DECIMAL_FIELDS:
        typed[n] = F.when(tok(n).rlike(T.DECIMAL_COMMA_NUMBER), F.replace(tok(n), F.lit(","), F.lit(".")).try_cast("double"))
    for n in TEXT_FIELDS:
        typed[n] = tok(n)
    # The parsed fields leave through a one-row generator: Catalyst cannot
    # push a filter on them below it, so the split and the token array are
    # computed once per line instead of once per reference.
    parsed = tokenized.select("*", F.inline(F.array(F.struct(*[typed[n].alias(n) for n, _ in CANONICAL_FIELDS]))))
    # A whole number must be there; a decimal may be missing. What didn't become a number is bad.
    bad_whole = reduce(or_, [F.col(n).isNull() for n in WHOLE_FIELDS])
    bad_decimal = reduce(or_, [F.col(n).isNull() & tok(n).isNotNull() for n in DECIMAL_FIELDS])
    blank = F.col("text") == ""
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(F.col("__bad_count"), F.lit("field_count"))
        .when(bad_whole, F.lit("bad_integer"))
        .when(bad_decimal, F.lit("bad_number"))
    )
    return parsed.select("file_id", "line_no", "text", blank.alias("blank"), reason.alias("reason"),
                         *[n for n, _ in CANONICAL_FIELDS])
