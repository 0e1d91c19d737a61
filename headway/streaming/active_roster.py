"""Trip assignments and roster changes per completed arrivals sweep, from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.operators import arrivals as arr
from headway.plans.fleet import per_sweep_rosters, sweep_order, sweep_states
from headway.session import prepare
from headway.sources import responses as resp
from headway.sources.tables import read_table
from headway.streaming.common import drain, stream_root, table_stream

OUTPUT = "sweep_id long, updates long, added long, removed long, total long"


def apply_sweeps(root: str, trips: storage.ChangingTable, applied: storage.ChangingTable, route: str | None):
    """foreachBatch body: apply each complete sweep of a micro-batch in order.

    ``trips`` is the trip table, ``applied`` the sweeps reported so far, which
    are skipped when they land again.  Both are read as the batches before
    left them, so a replayed batch is applied once.  A sweep changes only the
    trips it names and those active before it; no others are stored.  The
    trip rows changed by each sweep are written too, from which the table
    after any single sweep follows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        known = applied.read(batch_id, batch.select("sweep_id").distinct()).select("sweep_id")
        responses = batch.join(known, "sweep_id", "left_anti").persist()
        sweeps = sweep_order(resp.response_status(responses)).persist()
        if sweeps.take(1):
            changes = arr.assignment_changes(resp.arrivals_xml_scan(responses), "sweep").persist()
            named = changes.select("trip_id", F.lit(True).alias("_named")).distinct()
            state = trips.read(batch_id).join(named, "trip_id", "left").filter("active or _named").drop("_named").persist()
            final, c = sweep_states(state, changes, sweeps, route)
            storage.write_batch(
                c.select("sweep_id", "trip_id", "vehicle", "route", "canceled", "fetched_at", "response_id", "pos"),
                root, "trip_assignment_log", batch_id,
            )
            trips.write(final, batch_id)
            applied.write(per_sweep_rosters(state, c, sweeps, route), batch_id)
            state.unpersist()
            changes.unpersist()
        sweeps.unpersist()
        responses.unpersist()

    return run


def stream_active_roster(spark: SparkSession, folder: str, route: str | None = "3",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per completed sweep: assignment writes and how the route's roster changed."""
    prepare(spark)
    root = stream_root(spark, f"active_roster_{route}", folder)
    trips = storage.ChangingTable(root, "trips_info", "trip_id", read_table(spark, folder, "trips_info").select(*arr.TRIPS_INFO_COLUMNS))
    applied = storage.ChangingTable(root, "applied_sweeps", "sweep_id", spark.createDataFrame([], OUTPUT))
    arrivals = table_stream(spark, folder, "responses", max_files_per_trigger).filter(F.col("kind") == "arrivals")
    q = (
        arrivals.writeStream.foreachBatch(apply_sweeps(root, trips, applied, route))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    drain(q)
    return applied.read()
