"""Reading the text tables, and the settings that bound a Python batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headway.session import checkpoint_root, prepare


def ready(spark: SparkSession) -> SparkSession:
    """Pin session settings: UTC, adaptive plans, and Arrow batches bounded in rows and bytes."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return ready(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)
