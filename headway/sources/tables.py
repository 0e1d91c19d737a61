"""Readers for the stored tables of one folder, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.sources.schemas import TABLE_SCHEMAS


def table_glob(name: str) -> str:
    """File pattern of a table: ``<name>.parquet`` plus landed pieces ``<name>-*.parquet``."""
    return f"{{{name}.parquet,{name}-*.parquet}}"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{table_glob(name)}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of a folder with its declared schema.

    A table is ``<name>.parquet`` (a file or a folder of parts) and any
    pieces landed beside it as ``<name>-*.parquet``.  Declaring the schema
    keeps types stable whatever the writer inferred and lets Parquet prune
    columns and push filters from the first scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_staged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven staged schedule tables of a folder."""
    from headway.sources.schemas import SCHEDULE_TABLES

    return {t: read_table(spark, folder, t) for t in SCHEDULE_TABLES}
