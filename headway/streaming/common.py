"""Stream sources, checkpoint locations and the drain helper."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headway.session import prepare, warehouse_root
from headway.sources.schemas import TABLE_SCHEMAS
from headway.sources.tables import table_glob


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's files in ``folder`` with its declared schema.

    Files are picked up in the order they land; each landed file is read
    once.
    """
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("pathGlobFilter", table_glob(table))
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_root(spark: SparkSession, flow: str, folder: str) -> str:
    """Checkpoint and sink root of one flow over one input folder.

    Stable for a given input, so a rerun resumes from the checkpoint.
    """
    prepare(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/streams/{flow}/{tag}"


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
