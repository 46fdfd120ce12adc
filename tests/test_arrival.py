"""Late rows against a brute-force running maximum in file order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agrilake.operators.arrival import late_rows, late_rows_by_year
from agrilake.plans.crop_steps import late_crop_rows_by_year


def _brute_force(years):
    """(year, years_behind) per row by a plain running maximum."""
    out, highest = [], None
    for y in years:
        if y is None:
            out.append((None, None))
            continue
        out.append((y, max(0, highest - y) if highest is not None else 0))
        highest = y if highest is None else max(highest, y)
    return out


def _per_year(pairs):
    acc = {}
    for y, behind in pairs:
        if y is None:
            continue
        rows, late, most = acc.get(y, (0, 0, 0))
        acc[y] = (rows + 1, late + (behind > 0), max(most, behind))
    return {y: (n, late, late / n, most) for y, (n, late, most) in acc.items()}


@pytest.mark.parametrize("block_rows", [3, 1 << 20])
def test_hand_made_files_and_blocks(spark, tmp_path, block_rows):
    # Two files read in name order; blocks of 3 rows cut through the late runs.
    files = {"a": [2000, 2001, None, 1999, 2003, 2002, 2003, 1998], "b": [2001, 2004, None, 2004, 2000]}
    rows = [(name, i, y) for name, years in files.items() for i, y in enumerate(years)]
    df = spark.createDataFrame(rows, "file string, pos long, year long")
    got = {(r.file, r.pos): r.years_behind for r in late_rows(df, "file", "pos", "year", block_rows).collect()}
    expected = _brute_force(files["a"] + files["b"])
    keys = [(name, i) for name, years in files.items() for i in range(len(years))]
    assert [got[k] for k in keys] == [behind for _, behind in expected]
    per_year = {r.year: (r.rows, r.late_rows, r.late_share, r.max_years_behind)
                for r in late_rows_by_year(df, "file", "pos", "year", block_rows).collect()}
    assert per_year == _per_year(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_source_table_matches_running_maximum(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    years = pq.read_table(os.path.join(table_dir, "crop_yield_raw.parquet"), columns=["Crop_Year"]).column(0).to_pylist()
    expected = _per_year(_brute_force(years))
    got = {r.crop_year: (r.rows, r.late_rows, r.late_share, r.max_years_behind)
           for r in late_crop_rows_by_year(spark, table_dir).collect()}
    assert got == expected
    assert any(late for _, late, _, _ in got.values())
