"""Declared schemas of every table the pipeline reads or writes."""

from pyspark.sql import types as T

# Stored web pages: one row per HTTP fetch.
CRAWL_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# Delivered record batches: a serialized list of records per row.
CHART_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Landing and bronze facts, key (crawled_date, id); measures are raw text.
RAW_FACTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("revenue", T.StringType()),
        T.StructField("gross_change_per_day", T.StringType()),
        T.StructField("gross_change_per_week", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

# Landing and bronze title details, key id; every attribute is raw text.
RAW_DETAILS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("budget", T.StringType()),
        T.StructField("worldwide_gross", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

# Silver facts: typed measures.
SILVER_FACTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("gross_change_per_day", T.DoubleType()),
        T.StructField("gross_change_per_week", T.DoubleType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

# Silver details: typed rating and money.
SILVER_DETAILS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("director", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("worldwide_gross", T.DoubleType()),
        T.StructField("genre", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

# Gold report, key (week, id).
REPORT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("rank_change", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("weekly_gross_revenue", T.DoubleType()),
        T.StructField("gross_change_per_week", T.DoubleType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

# Stored table name -> declared schema.
TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "chart_batches": CHART_BATCHES,
    "movie_revenue": RAW_FACTS,
    "movies_detail": RAW_DETAILS,
    "weekly_movie_report": REPORT,
}

FACT_KEY = ["crawled_date", "id"]
DETAIL_KEY = ["id"]
REPORT_KEY = ["week", "id"]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
