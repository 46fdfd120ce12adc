"""Results do not depend on how the input is partitioned: the star (surrogate keys
included) and the synthetic years come out identical from differently split inputs."""

from __future__ import annotations

from agrilake.operators.star import build_star
from agrilake.plans.common import prepared_rows
from agrilake.sources.tables import read_zone_map


def _rows(df):
    return sorted(map(str, df.collect()))


def test_star_is_the_same_however_the_input_is_split(spark, odd_dir):
    prepared, zones = prepared_rows(spark, odd_dir), read_zone_map(spark, odd_dir)
    one = build_star(prepared.repartition(1), zones)
    many = build_star(prepared.repartition(11, "crop"), zones)
    for name, table in one.tables().items():
        assert _rows(table) == _rows(many.tables()[name]), name
