import datetime as dt

import pytest

from chartflow import schemas
from chartflow.sources.store import AppendTable, SnapshotTable
from chartflow.sources.tables import MissingColumnError, conform
from tests.helpers import rows_set

D = dt.date(2023, 10, 1)


def test_snapshot_versions(spark, work_dir):
    t = SnapshotTable(spark, f"{work_dir}/details", schemas.RAW_DETAILS)
    assert t.read().count() == 0
    a = spark.createDataFrame([("a", "A", "", "", "", "", "", "", D)], schemas.RAW_DETAILS)
    b = spark.createDataFrame([("b", "B", "", "", "", "", "", "", D)], schemas.RAW_DETAILS)
    assert t.write(a) == 1
    old = t.read()
    assert t.write(b) == 2
    assert [r.id for r in t.read().collect()] == ["b"]
    assert [r.id for r in old.collect()] == ["a"]
    t.write(b)
    assert rows_set(t.read()) == rows_set(b)


def test_snapshot_ignores_incomplete_version(spark, work_dir):
    t = SnapshotTable(spark, f"{work_dir}/details", schemas.RAW_DETAILS)
    t.write(spark.createDataFrame([("a", "A", "", "", "", "", "", "", D)], schemas.RAW_DETAILS))
    # A folder without a commit marker stands for a write still in progress.
    spark.createDataFrame([("z", "Z", "", "", "", "", "", "", D)], schemas.RAW_DETAILS).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{work_dir}/details/v=2")
    assert [r.id for r in t.read().collect()] == ["a"]


def test_append_by_name_and_partition_replace(spark, work_dir):
    t = AppendTable(spark, f"{work_dir}/facts", schemas.RAW_FACTS, "crawled_date")
    rows = spark.createDataFrame([("a", 1, "1", "-", "-", D), ("b", 2, "2", "-", "-", D + dt.timedelta(1))], schemas.RAW_FACTS)
    t.append(rows.select(*reversed(rows.columns)))
    assert rows_set(t.read()) == rows_set(rows)
    t.replace_partitions(spark.createDataFrame([("c", 3, "3", "-", "-", D)], schemas.RAW_FACTS))
    assert sorted(r.id for r in t.read().collect()) == ["b", "c"]


def test_conform_rejects_missing_column(spark):
    df = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(MissingColumnError):
        conform(df, schemas.RAW_DETAILS)
