"""When vehicles passed the stops of their trips, worked out from position reports along the trip's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import clock_seconds, local_seconds
from headway.operators import paths
from headway.operators.service import DAY, service_date

RUN = ["vehicle", "trip_id", "service_date"]


def advances(reports: DataFrame) -> DataFrame:
    """Stretches of path that each run covered for the first time, one per report that got further than all before it.

    ``reports`` are (vehicle, trip_id, service_date, response_id, last_message_at, progress_m).  A stretch reaches
    from ``reached_m`` (not included) to ``to_m``; the vehicle moved over it between the reports at ``from_m``, ``from_s``
    and ``to_m``, ``to_s``, in seconds after the service day's local midnight.  A run's first report covers nothing, as it
    is unknown when the vehicle passed what lies behind.
    """
    run = Window.partitionBy(*RUN).orderBy("last_message_at", "response_id")
    earlier = run.rowsBetween(Window.unboundedPreceding, -1)
    steps = reports.select(
        *RUN, F.col("progress_m").alias("to_m"), F.col("last_message_at").alias("to_at"), F.max("progress_m").over(earlier).alias("reached_m"),
        F.lag("progress_m").over(run).alias("from_m"), F.lag("last_message_at").over(run).alias("from_at"),
    )
    midnight = F.unix_date("service_date").cast("long") * DAY
    return steps.filter(F.col("to_m") > F.col("reached_m")).select(
        *RUN, "reached_m", "from_m", "to_m", (local_seconds("from_at") - midnight).alias("from_s"), (local_seconds("to_at") - midnight).alias("to_s")
    )


def stop_passages(reports: DataFrame, trips: DataFrame, calls: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per run (a vehicle on a trip on a service day) and call: when the vehicle passed the stop, and when it should have.

    ``reports`` are (response_id, vehicle, trip_id, last_message_at, latitude, longitude), ``trips`` (trip_id, shape_id,
    first_departure_s), ``calls`` (trip_id, stop_sequence, stop_id, arrival_time) and ``stops`` (stop_id, stop_lat, stop_lon).
    Times are seconds after the service day's local midnight.  A stop counts as passed at the first report at or beyond it; the time is
    interpolated from the report before.  Stops that the first report had already passed, and those never reached, have no row.
    """
    measured = paths.measured_paths(shapes)
    timed = trips.filter(F.col("first_departure_s").isNotNull() & F.col("shape_id").isNotNull())
    known = reports.filter(F.col("vehicle").isNotNull() & F.col("last_message_at").isNotNull()).join(timed, "trip_id")
    day = service_date("last_message_at", "first_departure_s")
    dated = known.select(
        "shape_id", "vehicle", "trip_id", day.alias("service_date"), "response_id", "last_message_at", "latitude", "longitude"
    )
    covered = advances(paths.path_progress(dated, measured))

    # A stop has one place on each path, however many trips follow it.
    timetable = calls.select("trip_id", "stop_sequence", "stop_id", clock_seconds("arrival_time").alias("scheduled_s"))
    called = storage.materialize(timetable.join(timed.select("trip_id", "shape_id"), "trip_id"))
    places = called.select("shape_id", "stop_id").distinct().join(
        stops.select("stop_id", F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude")), "stop_id"
    )
    placed = called.join(paths.path_progress(places, measured).select("shape_id", "stop_id", "progress_m"), ["shape_id", "stop_id"])
    passed = covered.join(placed, "trip_id").filter((F.col("progress_m") > F.col("reached_m")) & (F.col("progress_m") <= F.col("to_m")))
    share = (F.col("progress_m") - F.col("from_m")) / (F.col("to_m") - F.col("from_m"))
    return passed.select(
        *RUN, "stop_sequence", "stop_id", (F.col("from_s") + share * (F.col("to_s") - F.col("from_s"))).alias("passed_s"), "scheduled_s",
    )
