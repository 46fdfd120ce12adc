"""Date helpers for the sales sheet: format classes, parsing and day ordinals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.text import strip_unicode

# Proleptic Gregorian day number of 1970-01-01 when 0001-01-01 is day 1.
ORDINAL_OF_UNIX_EPOCH = 719163

# Accepted order-date spellings: ISO, month-first with a four-digit year, and month-first
# with a two-digit year that means 20xx.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
US_LONG_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
US_SHORT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when year, month and day do not form a real calendar day."""
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _match(text: Column, pattern: str, y: int, m: int, d: int, century: int = 0) -> Column:
    hit = text.rlike(pattern)
    year = F.regexp_extract(text, pattern, y).cast("int") + F.lit(century)
    date = _checked_date(year, F.regexp_extract(text, pattern, m), F.regexp_extract(text, pattern, d))
    return F.when(hit, date)


def _parsed_by_format(c: Column | str) -> tuple[Column, Column, Column]:
    text = strip_unicode(_col(c))
    iso = _match(text, ISO_PATTERN, 1, 2, 3)
    us_long = _match(text, US_LONG_PATTERN, 3, 1, 2)
    us_short = _match(text, US_SHORT_PATTERN, 3, 1, 2, century=2000)
    return iso, us_long, us_short


def parse_order_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``M/d/yyyy`` or ``M/d/yy`` (20xx); NULL when nothing fits or the day
    does not exist. Leading and trailing whitespace is ignored."""
    iso, us_long, us_short = _parsed_by_format(c)
    return F.coalesce(iso, us_long, us_short)


def order_date_format(c: Column | str) -> Column:
    """Class of an order-date text: null, empty, iso, us_long, us_short or invalid."""
    raw = _col(c)
    iso, us_long, us_short = _parsed_by_format(raw)
    return (
        F.when(raw.isNull(), "null")
        .when(strip_unicode(raw) == "", "empty")
        .when(iso.isNotNull(), "iso")
        .when(us_long.isNotNull(), "us_long")
        .when(us_short.isNotNull(), "us_short")
        .otherwise("invalid")
    )


def date_ordinal(c: Column | str) -> Column:
    """Proleptic Gregorian ordinal with 0001-01-01 as 1 (2021-01-01 gives 737791)."""
    return (F.unix_date(_col(c)) + F.lit(ORDINAL_OF_UNIX_EPOCH)).cast("long")
