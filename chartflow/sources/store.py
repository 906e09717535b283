"""Zone tables on a shared file system, written only through Spark.

Three layouts:

* **Snapshot tables** (dimension, silver tables): each write goes to a new
  version folder ``<table>/v=<n>``; the newest version holding Spark's
  ``_SUCCESS`` marker is current. A reader therefore sees one complete
  snapshot, never a mix, and a table is never overwritten while it is read.
* **Append tables** (landing and bronze facts, report, quarantine):
  Parquet partitioned by a date or week column; appends are atomic per job
  through Spark's commit protocol, and single partitions can be replaced
  with dynamic partition overwrite.
* **Bucketed tables** (landing details): partitioned by a hash bucket of the
  key; an upsert replaces only the buckets its keys fall in.

Old snapshot versions are kept; pruning them is left to the table's owner.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartflow.sources.tables import conform

log = logging.getLogger(__name__)

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version, complete) of every version folder of a snapshot table."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        m = _VERSION.match(status.getPath().getName())
        if m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


class SnapshotTable:
    """A table replaced as a whole, one complete version folder per write."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def current_version(self) -> int | None:
        done = [v for v, ok in _versions(self.spark, self.path) if ok]
        return done[-1] if done else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; it becomes current when its commit completes."""
        known = _versions(self.spark, self.path)
        v = (known[-1][0] + 1) if known else 1
        conform(df, self.schema).write.mode("errorifexists").parquet(f"{self.path}/v={v}")
        return v

    def create_if_absent(self) -> None:
        if self.current_version() is None:
            self.write(self.spark.createDataFrame([], self.schema))


class AppendTable:
    """A table that grows by appends, partitioned by one column.

    Writes carry Spark's ``rebalance`` hint on the partition column: adaptive
    execution then gathers each partition value's rows into few files, and
    splits a value with very many rows across several tasks, so neither tiny
    files nor one oversized task appear.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: str, base: DataFrame | None = None):
        """``base``: rows stored elsewhere that belong to the table; they are read with it and never written."""
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), schema, partition_by
        self.base = None if base is None else conform(base, schema)

    def _rows(self, df: DataFrame) -> DataFrame:
        return conform(df, self.schema).hint("rebalance", self.partition_by)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema) if self.base is None else self.base
        df = self.spark.read.schema(self.schema).parquet(self.path).select(*[f.name for f in self.schema.fields])
        return df if self.base is None else self.base.unionByName(df)

    def create_if_absent(self) -> None:
        if not exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._rows(df).write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay as stored."""
        (
            self._rows(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_by)
            .parquet(self.path)
        )


class RebuiltTable(AppendTable):
    """An append table that can also be rebuilt as a whole, in a version folder of its own.

    Appends and replaced partitions go to the current version. A rebuild
    becomes current when its commit completes; if it fails, or while it runs,
    readers see the version before. Rows always have the column ``required``:
    a partition emptied by a replacement is stored as one row without it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: str, required: str):
        self.root, self.required = path.rstrip("/"), required
        super().__init__(spark, self.root, schema, partition_by)

    def read(self) -> DataFrame:
        return super().read().where(F.col(self.required).isNotNull())

    def replace_partitions(self, df: DataFrame, partitions: DataFrame | None = None) -> None:
        """Replace the partitions present in ``df``, and empty those listed in ``partitions`` that ``df`` lacks."""
        if partitions is not None:
            emptied = partitions.select(self.partition_by).distinct().join(df, self.partition_by, "left_anti")
            df = df.unionByName(emptied, allowMissingColumns=True)
        super().replace_partitions(df)

    @property
    def path(self) -> str:
        done = [v for v, ok in _versions(self.spark, self.root) if ok]
        return f"{self.root}/v={done[-1] if done else 1}"

    @path.setter
    def path(self, value: str) -> None:
        self.root = value

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table; ``df`` may read the table itself."""
        known = _versions(self.spark, self.root)
        target = f"{self.root}/v={known[-1][0] + 1 if known else 1}"
        self._rows(df).write.mode("errorifexists").partitionBy(self.partition_by).parquet(target)


class BucketedTable:
    """A keyed table stored in hash buckets of its key, partitioned by bucket.

    An upsert reads and rewrites only the buckets its incoming keys fall in
    (dynamic partition overwrite), so its cost follows the size of the change,
    not of the table. Each bucket is replaced whole at commit; rerunning an
    upsert gives the same buckets.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.wanted = spark, path.rstrip("/"), schema, key, buckets

    @property
    def buckets(self) -> int:
        """Of the stored table, or else the wanted number."""
        fs, p, _ = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return next((int(n.removeprefix("buckets=")) for n in names if n.startswith("buckets=")), self.wanted)

    def bucket_of(self, key_col, buckets: int | None = None):
        return F.pmod(F.xxhash64(key_col), F.lit(buckets or self.buckets)).cast("int")

    def _stored_schema(self) -> T.StructType:
        parts = [T.StructField(name, T.IntegerType()) for name in ("buckets", "bucket")]
        return T.StructType(self.schema.fields + parts)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        return df.select(*[f.name for f in self.schema.fields])

    def read_buckets(self, buckets: DataFrame) -> DataFrame:
        """Rows of the given buckets (a one-column frame of bucket numbers, at most ``buckets`` rows)."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        # At most one row per bucket: a bounded broadcast that prunes partitions.
        df = df.join(F.broadcast(buckets), "bucket", "left_semi")
        return df.select(*[f.name for f in self.schema.fields])

    def _with_bucket(self, df: DataFrame, buckets: int) -> DataFrame:
        rows = conform(df, self.schema)
        rows = rows.withColumns({"buckets": F.lit(buckets), "bucket": self.bucket_of(rows[self.key], buckets)})
        return rows.hint("rebalance", "bucket")

    def create_if_absent(self) -> None:
        if not exists(self.spark, self.path):
            self.write(self.spark.createDataFrame([], self.schema))

    def write(self, df: DataFrame) -> None:
        """Replace the whole table, in the wanted number of buckets."""
        (
            self._with_bucket(df, self.wanted)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("buckets", "bucket")
            .parquet(self.path)
        )

    def replace_buckets(self, df: DataFrame) -> None:
        """Replace exactly the buckets present in ``df`` (rows already merged with their bucket's stored rows)."""
        rows = self._with_bucket(df, self.buckets).checkpoint(eager=True)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("buckets", "bucket").parquet(self.path)
