"""Numeric helpers: rounding, ratios, decade and policy-era labels, trend factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scale, round half to even, scale back (0.125 -> 0.12, 2.675 -> 2.68)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def decade_label(year: Column | str) -> Column:
    """Decade of a year with an 's': 1997 -> '1990s'."""
    decade = (F.floor(_col(year).cast("long") / F.lit(10)) * F.lit(10)).cast("long")
    return F.concat(decade.cast("string"), F.lit("s"))


# Policy eras by year: before 2000, the 2000s, the 2010s, and from 2020 on.
ERA_PRE_2000 = "Pre-2000 Era"
ERA_2000S = "2000's Policy Era"
ERA_2010S = "2010's Policy Era"
ERA_2020_ON = "2020+ Policy Era"


def policy_era(year: Column | str) -> Column:
    """Policy era of a year; NULL stays NULL."""
    y = _col(year)
    return (
        F.when(y < 2000, ERA_PRE_2000)
        .when(y < 2010, ERA_2000S)
        .when(y < 2020, ERA_2010S)
        .when(y >= 2020, ERA_2020_ON)
    )


def trend_factor(year: Column | str, base_year: int = 2020, rate: float = 0.01) -> Column:
    """Linear (not compounded) growth factor ``1 + rate * (year - base_year)``."""
    return F.lit(1.0) + F.lit(rate) * (_col(year) - F.lit(base_year)).cast("double")


def plain_decimal_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double in plain decimal form, never scientific.

    Spark prints large and small doubles as ``1.653952147E7``; this shifts the decimal
    point of that text instead, so the digits (and the parsed value) stay exactly the same.
    """
    text = _col(c).cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    point = F.regexp_extract(text, sci, 4).cast("int") + F.lit(1)  # digits before the point
    n = F.length(digits)
    shifted = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + F.lit(1), n)))
    )
    return F.when(text.rlike(sci), F.concat(sign, shifted)).otherwise(text)
