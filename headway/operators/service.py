"""What the schedule promised against what vehicles reported: trips delivered and adherence by stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_seconds

DAY = 86_400


def service_date(reported_at: str, departure_s: str):
    """The service day whose start of the trip is nearest to an instant; the earlier one of two equally near.

    The trip starts ``departure_s`` seconds after local midnight, which may be past the next midnight.
    """
    since = local_seconds(reported_at) - F.col(departure_s)
    return F.date_from_unix_date(F.ceil((since - DAY // 2) / DAY).cast("int"))


def service_delivery(trips: DataFrame, days: DataFrame, reports: DataFrame) -> DataFrame:
    """Per service day and route: trips scheduled, those seen and missed of them, and trips seen unscheduled.

    ``trips`` are (trip_id, route_id, service_id, first_departure_s), ``days`` (service_id, date) and ``reports``
    (trip_id, last_message_at).  Days without any report are left out.  Scheduled trips are counted by route and
    service before these are spread over their days, so no table of trips by days arises.
    """
    timed = trips.filter(F.col("first_departure_s").isNotNull())
    seen = reports.filter(F.col("last_message_at").isNotNull()).select("trip_id", "last_message_at").join(timed, "trip_id")
    seen = seen.select("trip_id", "route_id", "service_id", service_date("last_message_at", "first_departure_s").alias("date")).distinct()
    runs = days.select("service_id", "date", F.lit(True).alias("runs"))
    delivered = seen.join(runs, ["service_id", "date"], "left").groupBy("date", "route_id").agg(
        F.count("runs").alias("seen"), F.count_if(F.col("runs").isNull()).alias("unscheduled")
    )
    per_service = timed.groupBy("route_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
    reported_days = delivered.select("date").distinct()
    scheduled = days.join(F.broadcast(reported_days), "date", "left_semi").join(per_service, "service_id").select(
        "date", "route_id", F.col("n").alias("scheduled"), F.lit(0).alias("seen"), F.lit(0).alias("unscheduled")
    )
    both = scheduled.unionByName(delivered.withColumn("scheduled", F.lit(0))).groupBy("date", "route_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("scheduled", "seen", "unscheduled")]
    )
    return both.select(
        F.col("date").alias("service_date"), "route_id", "scheduled", "seen", (F.col("scheduled") - F.col("seen")).alias("missed"), "unscheduled"
    )


def adherence_by_stop(reports: DataFrame, calls: DataFrame) -> DataFrame:
    """Per stop: reports of the trips that call there, their vehicles, and the mean and spread of their adherence.

    A message that several polls returned counts once, and a trip serves a stop once.  Reports are summed up
    per trip and vehicle before they meet the trip's stops.
    """
    messages = reports.filter(F.col("adherence").isNotNull()).select("vehicle", "trip_id", "last_message_at", "adherence").distinct()
    per_trip = storage.materialize(messages.groupBy("trip_id", "vehicle").agg(
        F.count(F.lit(1)).alias("n"), F.avg("adherence").alias("mean"), F.var_pop("adherence").alias("var")
    ))
    served = storage.materialize(calls.filter(F.col("stop_id").isNotNull()).select("trip_id", "stop_id").distinct())
    parts = per_trip.join(served, "trip_id")
    per_stop = parts.groupBy("stop_id").agg(
        F.sum("n").alias("reports"), F.count_distinct("vehicle").alias("vehicles"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean_adherence")
    )
    # Distances from the stop's own mean, as sums of squares would lose digits.
    off = F.col("mean") - F.col("mean_adherence")
    spread = parts.join(per_stop.select("stop_id", "mean_adherence"), "stop_id").groupBy("stop_id").agg(
        F.sqrt(F.sum(F.col("n") * (F.col("var") + off * off)) / F.sum("n")).alias("stddev_adherence")
    )
    return per_stop.join(spread, "stop_id").select("stop_id", "reports", "vehicles", "mean_adherence", "stddev_adherence")
