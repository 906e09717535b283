"""Every query with result SQL gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from chartflow.jobs import core, loads
from chartflow.jobs.core_sql import CORE_SQL
from chartflow.jobs.loads_sql import LOADS_SQL
from tests.helpers import rows_set

TABLES = ["crawl_pages", "chart_batches", "movie_revenue", "movies_detail", "weekly_movie_report"]
SQL = {**CORE_SQL, **LOADS_SQL}


def job(name):
    return getattr(core, name, None) or getattr(loads, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return data_dir, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, name):
    data_dir, con = folder
    got = rows_set([tuple(r) for r in job(name)(spark, data_dir).collect()])
    want = rows_set(con.execute(SQL[name]).fetchall())
    assert got == want
