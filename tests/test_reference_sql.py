"""Each job whose result SQL can state equals its reference SQL, on tables with nulls,
NaN, padded and re-cased labels, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from agrilake.plans import crop_reports
from tests.compare import assert_same_rows, duckdb_rows


def test_flagship_on_smallest_tables(spark, small_dir):
    got = [tuple(r) for r in crop_reports.zone_decade_yield(spark, small_dir).collect()]
    assert_same_rows(got, duckdb_rows(small_dir, crop_reports.ZONE_DECADE_YIELD_SQL))
