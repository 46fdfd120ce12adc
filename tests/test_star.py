"""Star schema on a hand-made table: keys, null-safe season match, duplicates, audits."""

from __future__ import annotations

from agrilake.operators import analytics, cleaning, star
from agrilake.operators.star import build_star, missing_key_audit, unmapped_states
from tests.test_cleaning import SCHEMA

ROWS = [
    ("Rice", 1999, "Rabi", "Goa"),
    ("Rice", 1999, "Rabi", "Goa"),
    ("Rice", 1999, "Rabi", " goa "),
    ("Rice", 2000, None, "JAMMU AND KASHMIR"),
    ("Maize", 2010, "Kharif", "Atlantis"),
    (None, None, "Rabi", None),
]


def _input(spark):
    return spark.createDataFrame([(*r, 10.0, 20.0, 1.0, 1.0, 1.0, 2.0) for r in ROWS], SCHEMA)


def _zones(spark):
    return spark.createDataFrame([("Goa", "West"), ("Jammu And Kashmir", "North")], "state string, zone string")


def test_star_keys(spark):
    star = build_star(_input(spark), _zones(spark))
    locations = [tuple(r) for r in star.dim_location.orderBy("location_id").collect()]
    assert locations == [(1, "Atlantis", None), (2, "Goa", "West"), (3, "Jammu And Kashmir", "North")]
    crops = [tuple(r) for r in star.dim_crop.orderBy("crop_id").collect()]
    assert crops == [(1, "Maize", "Kharif"), (2, "Rice", "Rabi"), (3, "Rice", None)]
    assert [tuple(r) for r in star.dim_year.orderBy("year").collect()] == [
        (1999, "1990s", "Pre-2000 Era"), (2000, "2000s", "2000's Policy Era"), (2010, "2010s", "2010's Policy Era")
    ]
    keys = sorted(
        ((r.location_id, r.crop_id) for r in star.fact_production.collect()), key=lambda k: (k[0] or 0, k[1] or 0)
    )
    assert keys == [(None, None), (1, 1), (2, 2), (2, 2), (3, 3)]
    assert {r["yield"] for r in star.fact_production.collect()} == {2.0}


def test_audits(spark):
    star = build_star(_input(spark), _zones(spark))
    assert tuple(missing_key_audit(star.fact_production).first()) == (1, 1, 1)
    assert [r.state for r in unmapped_states(_input(spark), _zones(spark)).collect()] == ["Atlantis"]


def test_rollup_laws(spark):
    star = build_star(_input(spark), _zones(spark))
    rows = analytics.production_rollup_zone_state(star).collect()
    total = [r for r in rows if r.level == "total"][0]
    zones = [r for r in rows if r.level == "zone"]
    states = [r for r in rows if r.level == "state"]
    assert total.fact_rows == sum(r.fact_rows for r in zones) == sum(r.fact_rows for r in states) == 4
    assert {r.zone for r in zones} == {None, "West", "North"}


def test_shares_sum_to_one(spark, odd_dir):
    from agrilake.plans.crop_reports import crop_share_of_state_production, season_mix_by_zone

    for df, group in ((crop_share_of_state_production(spark, odd_dir), "state"),
                      (season_mix_by_zone(spark, odd_dir), "zone")):
        sums = df.groupBy(group).agg({"share": "sum"}).collect()
        assert all(abs(r[1] - 1.0) < 1e-9 for r in sums if r[1] is not None)


def test_fact_keys_without_spelling_broadcast(spark):
    """Past the lookup bound each row's state is title-cased in place: same fact rows."""
    from agrilake.operators.cleaning import dedup_rows
    from agrilake.operators.star import dim_crop, dim_location, fact_production
    from agrilake.schema import CROP_COLUMNS

    rows = dedup_rows(_input(spark).select(*CROP_COLUMNS))
    locations, crops = dim_location(rows, _zones(spark)), dim_crop(rows)
    broadcast = fact_production(rows, locations, crops)
    in_place = fact_production(rows, locations, crops, max_lookup_rows=0)
    assert sorted(map(str, broadcast.collect())) == sorted(map(str, in_place.collect()))


def test_lost_and_doubled_fact_rows_unbalance_their_year(spark):
    columns = "crop string, crop_year long, season string, state string, area double, production double, " \
        "annual_rainfall double, fertilizer double, pesticide double, yield double"
    row = ("Rice", 2019, "Kharif", "Goa", 2.0, 6.0, 1.0, 1.0, 1.0, 3.0)
    filled = ("Rice", 2019, "Kharif", "Goa", 5.0, None, 1.0, 1.0, 1.0, 2.0)
    rows = spark.createDataFrame([row, row, filled, (row[0], 2020, *row[2:]), (row[0], None, *row[2:])], columns)
    source = cleaning.source_balance(rows)
    fact = spark.createDataFrame([(2019, 6.0), (2019, 10.0), (2020, 6.0), (2020, 6.0)], "year long, production double")
    years = {r.year: r for r in star.reconcile_by_year(source, fact).collect()}
    assert years[2019].balanced and years[2019].repeated_rows == 1 and years[2019].imputed_production == 10.0
    assert not years[2020].balanced
    assert not years[None].balanced and years[None].fact_rows == 0
