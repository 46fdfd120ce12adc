"""Column helpers on hand-written edge cases."""

from __future__ import annotations

import datetime

import pytest

from agrilake.functions import (
    date_ordinal,
    decade_label,
    order_date_format,
    parse_order_date,
    plain_decimal_text,
    policy_era,
    round_half_even,
    title_case,
    trend_factor,
)
from agrilake.schema import normalize_columns, normalize_name, require_roles


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_name():
    assert normalize_name(" Crop Year ") == "crop_year"
    assert normalize_name("A  B") == "a__b"
    assert normalize_name("Order Date") == "order_date"
    assert normalize_name(normalize_name(" Crop Year ")) == "crop_year"


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Crop_Year` long, ` Annual Rainfall ` long")
    assert normalize_columns(df).columns == ["crop_year", "annual_rainfall"]


def test_require_roles_names_first_empty_role(spark):
    df = spark.createDataFrame([("a", 2000, 1.0)], "crop string, crop_year long, area double")
    with pytest.raises(ValueError, match="geography"):
        require_roles(df)
    no_number = spark.createDataFrame([("a", "b", "c")], "crop string, year_label string, state string")
    with pytest.raises(ValueError, match="numeric"):
        require_roles(no_number)
    missing_season = spark.createDataFrame([("a", 2000, "s")], "crop string, crop_year long, state string")
    with pytest.raises(ValueError, match="season"):
        require_roles(missing_season)


def test_title_case(spark):
    values = ["north-east", "a(bc) d", "x/yz", "o'neil", "4th street", None, "Kharif     ",
              "  Rice ", "OTHER  PULSES", "   ", "\tjammu and kashmir "]
    expected = ["North-East", "A(Bc) D", "X/Yz", "O'Neil", "4Th Street", None, "Kharif",
                "Rice", "Other  Pulses", "", "Jammu And Kashmir"]
    got = [r[0] for r in _one_col(spark, values, "string").select(title_case("v")).collect()]
    assert got == expected
    twice = _one_col(spark, values, "string").select(title_case(title_case("v"))).collect()
    assert [r[0] for r in twice] == expected


def test_decade_and_policy_era(spark):
    rows = _one_col(spark, [1997, 1999, 2000, 2009, 2010, 2019, 2020, 2025, None], "long").select(
        decade_label("v"), policy_era("v")
    ).collect()
    assert [r[0] for r in rows] == ["1990s", "1990s", "2000s", "2000s", "2010s", "2010s", "2020s", "2020s", None]
    assert [r[1] for r in rows] == [
        "Pre-2000 Era", "Pre-2000 Era", "2000's Policy Era", "2000's Policy Era", "2010's Policy Era",
        "2010's Policy Era", "2020+ Policy Era", "2020+ Policy Era", None,
    ]


def test_parse_order_date(spark):
    values = ["1/5/2020", "01/05/21", "2020-01-05", " 2020-01-05 ", "soon", "TBD", "", None,
              "2020-02-30", "13/01/2020", "1/32/2020", "2/29/2020", "2021-2-3"]
    rows = _one_col(spark, values, "string").select(parse_order_date("v"), order_date_format("v")).collect()
    d = datetime.date
    assert [r[0] for r in rows] == [d(2020, 1, 5), d(2021, 1, 5), d(2020, 1, 5), d(2020, 1, 5), None, None,
                                    None, None, None, None, None, d(2020, 2, 29), None]
    assert [r[1] for r in rows] == ["us_long", "us_short", "iso", "iso", "invalid", "invalid", "empty", "null",
                                    "invalid", "invalid", "invalid", "us_long", "invalid"]


def test_date_ordinal(spark):
    df = spark.createDataFrame([(datetime.date(1970, 1, 1),), (datetime.date(2021, 1, 1),),
                                (datetime.date(1, 1, 1),)], "v date")
    assert [r[0] for r in df.select(date_ordinal("v")).collect()] == [719163, 737791, 1]


def test_round_half_even(spark):
    rows = _one_col(spark, [0.125, 1.005, 2.675, 8.345, -0.125, None], "double").select(round_half_even("v", 2))
    assert [r[0] for r in rows.collect()] == [0.12, 1.0, 2.68, 8.35, -0.12, None]


def test_trend_factor(spark):
    rows = _one_col(spark, [2020, 2021, 2025], "long").select(trend_factor("v", 2020, 0.01)).collect()
    assert [round(r[0], 12) for r in rows] == [1.0, 1.01, 1.05]


def test_plain_decimal_text_round_trips(spark):
    values = [1.653952147e7, 1e-7, -2.5e10, 123.456, 0.0, 1e22, 5e-324, 0.1, -0.001234, 937003.0]
    rows = _one_col(spark, values, "double").select("v", plain_decimal_text("v").alias("t")).collect()
    for value, text in rows:
        assert "E" not in text and "e" not in text
        assert float(text) == value
