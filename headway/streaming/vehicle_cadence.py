"""Cadence gate over the vehicle response stream, with per-vehicle state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from headway.operators import vehicles as veh
from headway.operators import kernels
from headway.operators._util import ship_by_value
from headway.sources import responses as resp
from headway.streaming import state_kernels
from headway.streaming.common import drain, stream_root, table_stream

STATE = "times array<long>, cadence long, seen_rid long"
GATE_OUTPUT = "vehicle string, response_id long, _t long, cadence_s long"


def report_stream(responses: DataFrame) -> DataFrame:
    """Latest valid report of every landed vehicle response, picked row by row.

    Rows count however late they land.  Copies of a response are skipped by
    the gate's state, which remembers the last response seen.
    """
    latest = veh.latest_reports_from_documents(resp.parse_vehicles(responses))
    return veh.timed_reports(latest)


def gated(reports: DataFrame, payload: list[tuple[str, str]] | None = None) -> DataFrame:
    """Apply the cadence gate per vehicle in landing order; keep accepted reports.

    ``payload`` lists extra (column, type) pairs carried through unchanged.
    """
    payload = payload or []
    cols = ["vehicle", "response_id", F.unix_micros("last_message_at").alias("_t")] + [c for c, _ in payload]
    schema = GATE_OUTPUT.replace(", cadence_s long", "") + "".join(f", {c} {t}" for c, t in payload) + ", cadence_s long"
    ship_by_value(kernels)
    ship_by_value(state_kernels)
    return reports.select(*cols).groupBy("vehicle").applyInPandasWithState(
        state_kernels.cadence_gate_state, schema, STATE, "append", GroupStateTimeout.NoTimeout
    )


def cadence_stream(responses: DataFrame) -> DataFrame:
    """Accepted reports with their new cadence and due time."""
    g = gated(report_stream(responses))
    at = F.timestamp_micros("_t")
    return g.select(
        "vehicle", "response_id", at.alias("last_message_at"), "cadence_s",
        F.timestamp_add("SECOND", F.col("cadence_s"), at).alias("due_at"),
    )


OUTPUT = "vehicle string, response_id long, last_message_at timestamp, cadence_s long, due_at timestamp"


def stream_vehicle_cadence(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the gate over a folder's landed responses until drained; read all accepted reports."""
    root = stream_root(spark, "vehicle_cadence", folder)
    out = cadence_stream(table_stream(spark, folder, "responses", max_files_per_trigger))
    q = (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    drain(q)
    return spark.read.schema(OUTPUT).parquet(f"{root}/out")
