"""Physical plan checks: pushdown, one shuffle for the report, top-k, no Python outside extraction."""

import os
import re

import pytest

from chartflow.jobs import core, loads

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_scan_pushes_marker(spark, data_dir):
    plan = executed(core.incremental_scan(spark, data_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(crawled_date,", plan)


def test_top_n_is_take_ordered(spark, data_dir):
    assert "TakeOrderedAndProject" in executed(core.top_n(spark, data_dir))


@pytest.mark.parametrize("name", ["weekly_report", "weekly_history"])
def test_report_pre_aggregates_titles(spark, data_dir, name):
    plan = executed(getattr(core, name)(spark, data_dir))
    # Per-title work is map-side combined hash aggregation; no window holds a title's rows in one task.
    assert "partial_max_by(rank" in plan and "partial_sum(" in plan
    assert "Window" not in plan and "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["clean_revenue", "clean_details", "weekly_history", "headline_metrics", "search_pattern"])
def test_no_python_in_core_queries(spark, data_dir, name):
    plan = executed(getattr(core, name)(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_batch_decoding_stays_in_jvm(spark, data_dir):
    plan = executed(loads.parse_record_batches(spark, data_dir))
    assert "JsonToStructs" in plan or "from_json" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_extraction_reads_only_chart_pages(spark, data_dir):
    plan = executed(loads.extract_chart_rows(spark, data_dir))
    assert "MapInPandas" in plan
    assert "StringStartsWith(url,https://boxoffice.example.com/date/)" in plan
