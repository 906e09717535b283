"""The zones of one deployment and the tables each holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartflow import schemas
from chartflow.sources.store import AppendTable, BucketedTable, RebuiltTable, SnapshotTable

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)

SEEN_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("stream_batch", T.LongType()),
    ]
)

DAILY_TOTALS = T.StructType(
    [
        T.StructField("crawled_date", T.DateType()),
        T.StructField("titles", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)


class Warehouse:
    """Landing, bronze, silver and gold zones (plus quarantine) under one root folder."""

    def __init__(self, spark: SparkSession, root: str, detail_buckets: int = 16, stored_facts: DataFrame | None = None):
        """``detail_buckets``: hash buckets of the landing details, when these are next
        written whole; choose it so that one bucket stays a few hundred megabytes.

        ``stored_facts``: landing facts kept elsewhere. They count as landed and are
        read in place; only new facts are written under ``root``."""
        self.stored_facts = stored_facts
        self.spark = spark
        self.root = root.rstrip("/")
        self.detail_buckets = detail_buckets

    def _p(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    # landing
    @property
    def landing_facts(self) -> AppendTable:
        return AppendTable(self.spark, self._p("landing", "movie_revenue"), schemas.RAW_FACTS, "crawled_date", self.stored_facts)

    @property
    def landing_details(self) -> BucketedTable:
        return BucketedTable(
            self.spark, self._p("landing", "movies_detail"), schemas.RAW_DETAILS, "id", self.detail_buckets
        )

    # bronze
    @property
    def bronze_facts(self) -> AppendTable:
        return AppendTable(self.spark, self._p("bronze", "movie_revenue"), schemas.RAW_FACTS, "crawled_date")

    @property
    def bronze_details(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self._p("bronze", "movies_detail"), schemas.RAW_DETAILS)

    # silver
    @property
    def silver_facts(self) -> RebuiltTable:
        return RebuiltTable(self.spark, self._p("silver", "movie_revenue"), schemas.SILVER_FACTS, "crawled_date", required="id")

    @property
    def silver_details(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self._p("silver", "movies_detail"), schemas.SILVER_DETAILS)

    # gold
    @property
    def report(self) -> AppendTable:
        return AppendTable(self.spark, self._p("gold", "weekly_movie_report"), schemas.REPORT, "week")

    # bookkeeping
    @property
    def restated_report(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self._p("gold", "restated_movie_report"), schemas.REPORT)

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, self._p("quarantine", "rejects"), QUARANTINE, "load_date")

    @property
    def seen_batches(self) -> AppendTable:
        return AppendTable(self.spark, self._p("landing", "_seen_batches"), SEEN_BATCHES, "kind")

    @property
    def daily_totals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self._p("gold", "daily_totals"), DAILY_TOTALS)

    def create_tables(self) -> None:
        """Create every zone table that is absent; existing data is untouched."""
        for t in (
            self.landing_facts,
            self.landing_details,
            self.bronze_facts,
            self.bronze_details,
            self.silver_facts,
            self.silver_details,
            self.report,
            self.quarantine,
        ):
            t.create_if_absent()

    def seed_landing(self, facts: DataFrame, details: DataFrame) -> None:
        """Fill empty landing tables from existing tables (a first deployment)."""
        self.landing_facts.append(facts)
        self.landing_details.write(details)

    def seed_report(self, report: DataFrame) -> None:
        self.report.append(report)
