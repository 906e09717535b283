"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.session import new_work_dir, ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Ready a session for Python tasks over long texts.

    They get the package, and a thousand rows at a time unless the session has
    a batch size of its own: texts are large, and so several copies of a batch
    stay small.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "1000")


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from its key's text; rows without a key are in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared work folder once and go on from the files."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a job go when the job ends, so that those of many jobs do not add up."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def by_batch(function: Callable[[pa.RecordBatch], Iterator[dict]], columns: dict[str, str]):
    """A function for ``mapInArrow``: ``function`` turns a batch into column dictionaries."""
    schema = pa.schema([(name, ARROW[kind]) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in function(batch):
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def map_batches(df: DataFrame, function, columns: dict[str, str]) -> DataFrame:
    prepare(df.sparkSession)
    return df.mapInArrow(by_batch(function, columns), ddl(columns))


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
