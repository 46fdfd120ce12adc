"""Plan checks: the jobs stay inside the JVM (no Python evaluation) and prune columns."""

from __future__ import annotations

import pytest

from agrilake.plans import crop_reports, sales_jobs
from agrilake.plans.crop_steps import conform_crop_labels, dedup_crop_rows, duplicate_row_report, late_crop_rows_by_year

LAZY_JOBS = [
    getattr(crop_reports, n) for n in dir(crop_reports)
    if callable(getattr(crop_reports, n)) and not n.startswith("_") and getattr(crop_reports, n).__module__ == crop_reports.__name__
    and n not in {"title_case_sql"}
] + [
    sales_jobs.order_date_format_profile, sales_jobs.sales_history_integrity, sales_jobs.sales_trend_fit,
    sales_jobs.actual_vs_forecast, sales_jobs.sales_trend_by_product, sales_jobs.sales_daily_totals,
    sales_jobs.sales_monthly_by_product, sales_jobs.sales_tail_rows, sales_jobs.sales_forecast_backtest,
    conform_crop_labels, dedup_crop_rows, duplicate_row_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(crop_reports.production_rollup_zone_state(spark, small_dir))
    assert "ReadSchema" in plan


_AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(node):
    """The plan below adaptive-execution and query-stage wrappers."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _physical(node.inputPlan())
    return node


def _aggregated_on_every_path(node) -> bool:
    node = _physical(node)
    if node.nodeName() in _AGGREGATES:
        return True
    kids = _children(node)
    if not kids:
        return not node.nodeName().startswith("Scan parquet") and "FileScan" not in node.toString()
    return all(_aggregated_on_every_path(k) for k in kids)


def _global_windows(node):
    node = _physical(node)
    found = [node] if node.nodeName() == "Window" and node.partitionSpec().isEmpty() else []
    for k in _children(node):
        found += _global_windows(k)
    return found


WINDOWED_JOBS = [j for j in LAZY_JOBS] + [late_crop_rows_by_year]


@pytest.mark.parametrize("job", WINDOWED_JOBS, ids=[j.__name__ for j in WINDOWED_JOBS])
def test_no_single_partition_window_over_raw_rows(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan()
    for window in _global_windows(plan):
        assert _aggregated_on_every_path(window.child()), window.toString()


def test_window_check_sees_global_windows(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from agrilake.sources.tables import read_crop_raw

    raw = read_crop_raw(spark, small_dir).withColumn("n", F.row_number().over(Window.orderBy("Crop_Year")))
    windows = _global_windows(raw._jdf.queryExecution().executedPlan())
    assert windows and not _aggregated_on_every_path(windows[0].child())
    late = _global_windows(late_crop_rows_by_year(spark, small_dir)._jdf.queryExecution().executedPlan())
    assert late and all(_aggregated_on_every_path(w.child()) for w in late)
