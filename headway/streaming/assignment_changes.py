"""Assignment changes emitted continuously from the arrivals response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from headway.operators import arrivals as arr
from headway.operators._util import ship_by_value
from headway.sources import responses as resp
from headway.streaming import state_kernels
from headway.streaming.common import drain, stream_root, table_stream

OUTPUT = "response_id long, pos int, sweep_id long, trip_id long, vehicle string, route string, canceled boolean"
STATE = "seen boolean, last string, seen_rid long, seen_pos int"


def assignment_change_stream(responses: DataFrame, scope: str = "sweep") -> DataFrame:
    """Streaming assignment changes in landing order, with the last vehicle per trip as state.

    With scope 'sweep' the state is per (sweep, trip), else per trip.  It never
    expires, so rows count however late they land.  Copies of a response are
    skipped by the state, which remembers the last position processed.
    """
    scan = resp.arrivals_xml_scan(responses, dedupe=False)
    rows = arr.assigned_arrivals(scan, with_canceled=True).filter(F.col("trip_id").isNotNull())
    keys = ["sweep_id", "trip_id"] if scope == "sweep" else ["trip_id"]
    ship_by_value(state_kernels)
    return rows.groupBy(*keys).applyInPandasWithState(
        state_kernels.assignment_changes_state, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout,
    )


def stream_assignment_changes(spark: SparkSession, folder: str, scope: str = "sweep",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the change stream over a folder's landed responses until drained.

    Output goes to an exactly-once Parquet sink; the returned DataFrame
    reads everything the stream has emitted so far.
    """
    root = stream_root(spark, f"assignment_changes_{scope}", folder)
    changes = assignment_change_stream(table_stream(spark, folder, "responses", max_files_per_trigger), scope)
    q = (
        changes.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    drain(q)
    return spark.read.schema(OUTPUT).parquet(f"{root}/out")
