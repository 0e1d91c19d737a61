"""Requests per local day counted from the response stream, with the pause flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_date
from headway.operators.usage import DAILY_LIMIT, PAUSE_RATIO
from headway.streaming.common import drain, stream_root, table_stream

# Rows may land up to 12 hours late; a row exactly at the watermark would be dropped.
LATENESS = "18 hours"


def daily_hit_stream(responses: DataFrame) -> DataFrame:
    """Per local day, the running count of requests.

    A request is an arrivals response or a poll's first attempt.  Copies of
    a response are dropped with state kept for the allowed lateness; local
    days are one-day windows starting at 10:00 UTC (local midnight).
    """
    r = (
        responses.filter((F.col("kind") == "arrivals") | ((F.col("kind") == "vehicle") & (F.col("attempt") == 1)))
        .select("response_id", "fetched_at")
        .withWatermark("fetched_at", LATENESS)
        .dropDuplicates(["response_id", "fetched_at"])
    )
    w = F.window("fetched_at", "1 day", startTime="10 hours")
    return r.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("hits")).select(
        local_date(F.col("w.start")).alias("date"), "hits"
    )


def _upsert_counts(spark: SparkSession, root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        prev = storage.read_before(spark, root, "api_hits_count", batch_id)
        new = batch.select("date", "hits")
        if prev is not None:
            new = prev.join(new.select("date"), "date", "left_anti").unionByName(new)
        storage.write_batch(new, root, "api_hits_count", batch_id)

    return run


def stream_daily_hits(spark: SparkSession, folder: str, limit: int = DAILY_LIMIT, ratio: float = PAUSE_RATIO,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counter over landed responses until drained; return days, hits and the flag.

    Counts are written as they change (update mode) into a counter table
    keyed by date; each micro-batch's new counts replace the stored ones.
    """
    root = stream_root(spark, "daily_hits", folder)
    counts = daily_hit_stream(table_stream(spark, folder, "responses", max_files_per_trigger))
    q = (
        counts.writeStream.outputMode("update").foreachBatch(_upsert_counts(spark, root))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    drain(q)
    table = storage.read_last_batch(spark, root, "api_hits_count")
    if table is None:
        return spark.createDataFrame([], "date date, hits bigint, limit_reached boolean")
    return table.select("date", "hits", (F.col("hits") >= F.lit(limit * ratio)).alias("limit_reached"))
