"""Vehicle positions and their history kept current from the vehicle response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_date
from headway.operators import vehicles as veh
from headway.session import prepare
from headway.sources import responses as resp
from headway.sources.tables import read_table
from headway.streaming.common import drain, stream_root, table_stream
from headway.streaming.vehicle_cadence import gated, report_stream

PAYLOAD = [
    ("fetched_us", "long"), ("driver", "long"), ("latitude", "double"), ("longitude", "double"),
    ("adherence", "double"), ("route", "string"),
]
LANDING_ORDER = ["response_id"]


def accepted_writes(responses: DataFrame) -> DataFrame:
    """Reports that pass the cadence gate, in the shape of vehicle-table writes."""
    reports = report_stream(responses).withColumn("fetched_us", F.unix_micros("fetched_at"))
    g = gated(reports, PAYLOAD)
    return g.select(
        "vehicle", "response_id", F.timestamp_micros("_t").alias("last_message_at"),
        F.timestamp_micros("fetched_us").alias("fetched_at"), "driver", "latitude", "longitude", "adherence", "route",
    )


def vehicle_table(root: str, initial: DataFrame) -> storage.ChangingTable:
    """The stream's vehicle table, with the number of images logged per vehicle."""
    start = veh.normalized_vehicle_info(initial).withColumn("entry_count", F.lit(0).cast("bigint"))
    return storage.ChangingTable(root, "vehicle_info", "number", start)


def apply_writes(root: str, table: storage.ChangingTable):
    """foreachBatch body: upsert a micro-batch of writes and append their images.

    Only rows of vehicles in the batch are read and written.  They are stored
    under the batch id, so a replayed batch rebuilds the same state from the
    state before it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        writes = batch.persist()
        prev = table.read(batch_id, writes.select(F.col("vehicle").alias("number")).distinct())
        audit = veh.vehicle_audit(prev, writes, LANDING_ORDER).persist()
        storage.write_batch(
            audit.withColumn("log_date", local_date("log_time")), root, "vehicle_info_audit", batch_id,
            partition_by=["log_date"],
        )
        counts = audit.groupBy(F.col("number").alias("_number")).agg(F.max("entry_no").cast("bigint").alias("entry_count"))
        changed = veh.upsert_vehicle_positions(prev.drop("entry_count"), writes, LANDING_ORDER)
        table.write(changed.join(counts, F.col("number").eqNullSafe(F.col("_number"))), batch_id)
        audit.unpersist()
        writes.unpersist()

    return run


def quarantine_stream(responses: DataFrame) -> DataFrame:
    """Vehicle responses that cannot be used, with their status (stateless)."""
    status = resp.parse_vehicles(responses).select("response_id", "request_key", "poll_id", "attempt", "fetched_at", "status")
    return status.filter(F.col("status").isin("no_body", "malformed", "error"))


def stream_vehicle_positions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the vehicle flow over landed responses until drained; return the vehicle table.

    A second query over the same landed files keeps unusable responses in
    a quarantine (an exactly-once Parquet sink).
    """
    prepare(spark)
    root = stream_root(spark, "vehicle_positions", folder)
    table = vehicle_table(root, read_table(spark, folder, "vehicle_info"))
    writes = accepted_writes(table_stream(spark, folder, "responses", max_files_per_trigger))
    q = (
        writes.writeStream.foreachBatch(apply_writes(root, table))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    bad = quarantine_stream(table_stream(spark, folder, "responses", max_files_per_trigger).filter(F.col("kind") == "vehicle"))
    q2 = (
        bad.writeStream.format("parquet").option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint").trigger(availableNow=True).start()
    )
    drain(q)
    drain(q2)
    return table.read().select(*veh.VEHICLE_COLUMNS)


def stream_audit(spark: SparkSession, folder: str) -> DataFrame | None:
    """Every history image the vehicle stream has appended for a folder's input."""
    return storage.read_batches(spark, stream_root(spark, "vehicle_positions", folder), "vehicle_info_audit")
