import datetime as dt

from pyspark.sql import functions as F

from chartflow.plans import daily
from chartflow.sources.warehouse import Warehouse
from tests.helpers import rows_set
from tests.test_extraction import pages  # the made-up crawl shared with the extraction tests

DAY = dt.date(2023, 11, 18)
assert pages is not None


def test_daily_load(spark, work_dir, pages):
    wh = Warehouse(spark, work_dir)
    wh.create_tables()
    out = daily.daily_load(wh, pages, DAY)
    assert sorted((r.id, r.rank, r.revenue) for r in out.collect()) == [("tt0000001", 1, "1,234"), ("tt0000002", 2, "500")]
    reasons = sorted(r.reason for r in wh.quarantine.read().collect())
    assert reasons == ["duplicate_id", "duplicate_id", "missing_cell", "no_release_page", "no_title_id"]
    det = {r.id: r for r in wh.landing_details.read().collect()}
    assert det["tt0000001"].crawled_date == DAY and det["tt0000002"].title == "null"
    first = rows_set(wh.landing_facts.read())
    before = wh.landing_facts.read().inputFiles()
    again = daily.daily_load(wh, pages, DAY)
    assert rows_set(again) == rows_set(out)
    assert rows_set(wh.landing_facts.read()) == first
    assert sorted(wh.landing_facts.read().inputFiles()) == sorted(before)


def test_backfill_equals_daily_loads(spark, work_dir, pages):
    wh = Warehouse(spark, f"{work_dir}/a")
    wh.create_tables()
    added = daily.backfill(wh, pages, "2023-11-17", "2023-11-19")
    other = Warehouse(spark, f"{work_dir}/b")
    other.create_tables()
    for day in ("2023-11-19", "2023-11-18", "2023-11-17"):
        daily.daily_load(other, pages, day)
    assert rows_set(added) == rows_set(other.landing_facts.read())
    assert daily.backfill(wh, pages, "2023-11-17", "2023-11-19").count() == 0
    assert wh.landing_facts.read().where(F.col("crawled_date") == F.lit(DAY)).count() == 2
