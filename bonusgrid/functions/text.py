"""Text codecs of the feed and export formats, as column expressions.

Feeds and exports are ``;``-separated, double-quoted, decimal-comma text in the
Windows-1252 code page. Everything here runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ";"

# Cell values read as missing, compared exactly (the usual CSV null tokens).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A", "#N/A N/A",
    "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_COMMA_NUMBER = r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)$"

# The 27 characters that Windows-1252 maps to bytes 0x80-0x9F, in byte order
# (0x81, 0x8D, 0x8F, 0x90 and 0x9D are unassigned).
CP1252_HIGH_CHARS = (
    "€‚ƒ„…†‡ˆ‰Š‹ŒŽ"
    "‘’“”•–—˜™š›œžŸ"
)
# A character outside Windows-1252: not ASCII, not Latin-1 above 0x9F, not one of the 27.
OUTSIDE_CP1252 = "[^\\x00-\\x7F\\xA0-\\xFF" + CP1252_HIGH_CHARS + "]"


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them, and ``""`` inside reads ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def is_missing(token: Column) -> Column:
    """True for a null or a missing-value token."""
    return token.isNull() | token.isin(MISSING_TOKENS)


def outside_cp1252(text: Column) -> Column:
    """True if the text holds a character Windows-1252 cannot encode."""
    return text.rlike(OUTSIDE_CP1252)


def csv_field(text: Column) -> Column:
    """Render one text cell: null is empty; quote it if it holds ``;``, ``"`` or a line break."""
    needs_quotes = text.rlike('[;"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def _positional(digits: Column, point: Column) -> Column:
    """``digits`` with a decimal comma after the first ``point`` of them; zeros fill up."""
    size = F.length(digits)
    whole = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, "0")).otherwise(F.lit("0"))
    part = F.when(point < 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, size))
    return F.concat(whole, F.lit(","), F.when(part == "", F.lit("0")).otherwise(part))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _fewest_digits(x: Column) -> Column:
    """Any finite double from the digits of its text, or fewer if they read back to it.

    Two texts of at most 15 digits never read as the same double, so only texts of
    more digits, up to 18, can be too long, and only their roundings to 15 digits
    or more can be the shortest.
    """
    def parsed(text: Column) -> Column:
        number = F.split_part(text, F.lit("E"), F.lit(1))
        exponent = F.coalesce(F.nullif(F.split_part(text, F.lit("E"), F.lit(2)), F.lit("")).cast("int"), F.lit(0))
        digits = F.ltrim(F.replace(number, F.lit("."), F.lit("")), F.lit("0"))
        # Leading zeros dropped move the decimal point to the left.
        return F.struct(digits.alias("digits"), (F.instr(number, ".") + exponent + F.length(digits) - F.length(number)).alias("point"))

    def rounded(n: Column, kept: int) -> Column:
        short = (F.round(F.concat(F.lit("0."), n["digits"]).cast("decimal(38,30)"), kept)
                 * F.lit(10**kept).cast("decimal(20,0)")).cast("decimal(20,0)").cast("string")
        value = F.concat(short, F.lit("E"), (n["point"] - kept).cast("string")).cast("double")
        fits = (F.length(n["digits"]) > kept) & (value == F.abs(x))
        return F.when(fits, F.struct(short.alias("digits"), (n["point"] + F.length(short) - kept).alias("point")))

    shortest = _bound(_bound(F.abs(x).cast("string"), parsed), lambda n: F.coalesce(*[rounded(n, k) for k in (15, 16, 17)], n))
    shown = _bound(shortest, lambda n: _positional(F.rtrim(n["digits"], F.lit("0")), n["point"]))
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), shown)


def decimal_comma(x: Column) -> Column:
    """A double in the shortest form that reads back to it, with ``,`` as decimal
    mark and at least one decimal, never in exponent form (``60,0``, ``0,2531``).
    NaN and infinities are null.

    The JVM's own text of a double is not the shortest on every Java version
    (``2e23`` prints as ``1.9999999999999998E23`` on Java 17), but it is if it has
    at most 15 digits, as nearly all prices have.
    """
    text = x.cast("string")
    plain = (F.length(text) <= 16) & ~text.contains("E")
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite & plain, F.replace(text, F.lit("."), F.lit(","))).when(finite, _fewest_digits(x))
