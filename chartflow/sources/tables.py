"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartflow import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from storage."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    A declared column missing from ``df`` raises instead of coming back NULL.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: columns missing from storage: {missing}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        if df.schema[present[f.name.lower()]].dataType != f.dataType:
            src = src.cast(f.dataType)
        cols.append(src.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, table)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five stored tables of a folder, by name, with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name], name)


def zone_scan(spark: SparkSession, data_dir: str, name: str = "movies_detail") -> DataFrame:
    """Read a named zone table with the schema declared for it."""
    return load(spark, data_dir, name)
