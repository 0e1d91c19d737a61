"""Zipped schedule feeds: members, cleaned CSV records and typed staged rows.

Archives are landed as ``<feed_id>.zip`` files.  They are read with the
``binaryFile`` source, once per table: a task finds its table's member through
the archive's directory and unpacks no other, so the members of a large feed
are read side by side.  Records stream out as rows, so those of a large member
spread over the cluster at the first shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators._util import ship_by_value
from headway.sources import zip_records
from headway.sources.schemas import SCHEDULE_COLUMNS
from headway.sources.zip_records import LOADED_MEMBERS

_ROWS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("record_no", T.LongType()), T.StructField("record", T.StringType()),
    T.StructField("data_lines", T.LongType()),
])

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # An unquoted empty field is null; a quoted empty field stays ''.
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def archive_rows(spark: SparkSession, path: str, tables: tuple[str | None, ...] = (*LOADED_MEMBERS, None)) -> DataFrame:
    """Member and record rows of every ``*.zip`` archive below ``path``; None stands for members that aren't loaded."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    ship_by_value(zip_records)
    parts = [files.select("path", "content").mapInPandas(zip_records.archive_rows(t), _ROWS) for t in tables]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.withColumn("feed_id", F.regexp_extract("path", r"([0-9]+)\.zip\z", 1).try_cast("bigint"))


def feed_archive_members(rows: DataFrame) -> DataFrame:
    """Loaded members per feed with their count of non-blank data lines."""
    return rows.filter(F.col("status") == "ok").select("feed_id", "table_name", "data_lines")


def archive_status(rows: DataFrame) -> DataFrame:
    """Members (or archives) that were not loaded, with the reason."""
    return rows.filter(~F.col("status").isin("ok", "record")).select("feed_id", "path", "member", "table_name", "status")


def feed_text_clean(rows: DataFrame) -> DataFrame:
    """Numbered CSV records of every loaded member."""
    return rows.filter(F.col("status") == "record").select("feed_id", "table_name", "record_no", "record")


def feed_csv_load(records: DataFrame, table: str = "stop_times") -> tuple[DataFrame, DataFrame]:
    """Parse one table's records by position into typed staged rows.

    Returns (rows, quarantine).  A record with the wrong field count or a
    field that does not cast goes to the quarantine with its reason.
    """
    cols = SCHEDULE_COLUMNS[table]
    typed = T.StructType(list(cols.fields) + [T.StructField("_corrupt_record", T.StringType())])
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in cols.fields]
                         + [T.StructField("_corrupt_record", T.StringType())])
    r = records.filter(F.col("table_name") == table).select(
        "feed_id", "record_no", "record",
        F.from_csv("record", typed.simpleString(), CSV_OPTIONS).alias("v"),
        F.from_csv("record", texts.simpleString(), CSV_OPTIONS)["_corrupt_record"].alias("_shape"),
    )
    good = r.filter(F.col("v._corrupt_record").isNull()).select(
        "feed_id", *[F.col(f"v.{c}").alias(c) for c in cols.names]
    )
    bad = r.filter(F.col("v._corrupt_record").isNotNull()).select(
        "feed_id", F.lit(table).alias("table_name"), "record_no", "record",
        F.when(F.col("_shape").isNotNull(), "field_count").otherwise("bad_value").alias("reason"),
    )
    return good, bad
