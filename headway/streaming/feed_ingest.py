"""Schedule load run for each newly registered feed, from the registry stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import storage
from headway.plans.feeds import load_schedule
from headway.session import prepare
from headway.sources.schemas import SCHEDULE_TABLES
from headway.sources.tables import read_table
from headway.streaming.common import drain, stream_root, table_stream

OUTPUT = "feed_id long, table_name string, staged_rows long, upserted_rows long, status string"


def ingest_feeds(spark: SparkSession, root: str, folder: str):
    """foreachBatch body: add arrived registry rows and load every pending feed not yet ok.

    Each load goes on from the tables of the one before and merges only what
    none has merged yet, so a replayed batch changes nothing; ok feeds leave
    the batch marked consumed.  Feeds that land already loaded go below all merges.
    """
    staged = {t: read_table(spark, folder, t) for t in SCHEDULE_TABLES}

    def run(batch: DataFrame, batch_id: int) -> None:
        prev = storage.read_before(spark, root, "feed_registry", batch_id)
        arrived = batch.dropDuplicates(["feed_id"])
        registry = arrived if prev is None else prev.join(arrived.select("feed_id"), "feed_id", "left_anti").unionByName(arrived)
        registry = storage.store(registry, root, f"feed_registry_input/batch={batch_id:012d}")
        came_loaded = bool(arrived.filter("consumed").take(1))
        report = load_schedule(spark, staged, registry, f"{root}/load", go_on=True, rebuild=came_loaded)
        storage.write_batch(report.withColumn("batch_id", F.lit(batch_id)), root, "feed_load_log", batch_id)
        new_registry = storage.read_latest(spark, f"{root}/load", "feed_registry")
        storage.write_batch(new_registry, root, "feed_registry", batch_id)

    return run


def stream_feed_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load feeds as their registry rows land; return the latest report row per feed and table."""
    prepare(spark)
    root = stream_root(spark, "feed_ingest", folder)
    feeds = table_stream(spark, folder, "feed_registry", max_files_per_trigger)
    q = (
        feeds.writeStream.foreachBatch(ingest_feeds(spark, root, folder))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    drain(q)
    log = storage.read_batches(spark, root, "feed_load_log")
    if log is None:
        return spark.createDataFrame([], OUTPUT)
    w = Window.partitionBy("feed_id", "table_name").orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "feed_id", "table_name", "staged_rows", "upserted_rows", "status"
    )
