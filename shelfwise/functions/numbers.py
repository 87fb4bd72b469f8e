"""Locale-aware number reading as native Column expressions.

Marketplace pages print numbers with their site's conventions: ``1.299,00 €``,
``$1,299.99``, ``9 999 osób``, ``2K+ bought``.  Each reader takes the first
number of a text, joins digit groups and returns a typed value, or NULL when
the text holds none.  Nothing here raises on arbitrary text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import PRICE

# Group separators: comma, dot, space, no-break space, narrow no-break space.
_GROUP = r"[,. \x{A0}\x{202F}]"
_SPACE_GROUP = r"[ \x{A0}\x{202F}]"

# A price: digit groups of three, then an optional one- or two-digit fraction.
PRICE_NUMBER = rf"(\d+(?:{_GROUP}\d{{3}})*)(?:[.,](\d{{1,2}}))?"
# A count whose groups may be split by ',', '.', space or NBSP.
GROUPED_COUNT = rf"(\d+(?:{_GROUP}\d{{3}})*)"
# A count whose groups may only be split by space or NBSP.
SPACED_COUNT = rf"(\d+(?:{_SPACE_GROUP}\d{{3}})*)"


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def _matched(col: Column, pattern: str) -> Column:
    return col.isNotNull() & col.rlike(pattern)


def grouped_long(col: Column, pattern: str = GROUPED_COUNT, group: int = 1) -> Column:
    """First number matching ``pattern``, separators removed, as a long; NULL if none."""
    whole = digits_only(F.regexp_extract(col, pattern, group))
    return F.when(_matched(col, pattern), whole.try_cast("long"))


def price_value(col: Column, pattern: str = PRICE_NUMBER) -> Column:
    """First price in a text as DECIMAL(12,2): groups joined, fraction after '.' or ','."""
    whole = digits_only(F.regexp_extract(col, pattern, 1))
    frac = F.regexp_extract(col, pattern, 2)
    text = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    return F.when(_matched(col, pattern), text.try_cast(PRICE))


def normalized_price_text(col: Column, pattern: str = PRICE_NUMBER) -> Column:
    """The text with its first price rewritten ungrouped with a decimal point.

    ``1.299,00 €`` becomes ``1299.00 €`` and ``$1,299.99`` becomes ``$1299.99``;
    the currency sign and the rest of the text are kept.
    """
    whole = digits_only(F.regexp_extract(col, pattern, 1))
    frac = F.regexp_extract(col, pattern, 2)
    number = F.concat(whole, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    start = F.regexp_instr(col, F.lit(pattern))
    length = F.length(F.regexp_extract(col, pattern, 0))
    rewritten = F.concat(
        F.substring(col, F.lit(1), start - 1),
        number,
        F.substring(col, start + length, F.length(col) + 1),
    )
    return F.when(_matched(col, pattern), rewritten).otherwise(col)


def decimal_comma_double(col: Column, anchored: bool = False) -> Column:
    """First number with ',' or '.' as decimal point, as a double; NULL if none."""
    pattern = r"^\s*(\d+(?:[.,]\d+)?)" if anchored else r"(\d+(?:[.,]\d+)?)"
    found = F.translate(F.regexp_extract(col, pattern, 1), ",", ".")
    return F.when(_matched(col, pattern), found.try_cast("double"))


def scaled_count(col: Column) -> Column:
    """``2K+`` -> 2000, ``1,5M`` -> 1500000: a number, times 1000 for K, 10^6 for M, truncated."""
    pattern = r"(\d+(?:[.,]\d+)?)\s*([KkMm]?)"
    base = F.translate(F.regexp_extract(col, pattern, 1), ",", ".").try_cast("decimal(24,6)")
    unit = F.lower(F.regexp_extract(col, pattern, 2))
    factor = F.when(unit == "k", F.lit(1000)).when(unit == "m", F.lit(1000000)).otherwise(F.lit(1))
    return F.when(_matched(col, pattern), F.floor(base * factor).try_cast("long"))
