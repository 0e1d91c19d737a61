"""What a day's run of the live flows does to the tables that the last run left.

Days are cut by fetch time, so a sweep may start before midnight and end after it, and a vehicle's cadence goes
on.  Trips therefore keep the sweep and place of their first and last write, and a change of vehicle is judged
against what the sweep said the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import local_date
from headway.operators import arrivals as arr
from headway.operators import vehicles as veh

WRITE = ["started_at", "sweep_id", *arr.ARRIVAL_ORDER]  # sweeps in order of their start, then arrivals


def first_trips(trips_info: DataFrame) -> DataFrame:
    """A trip table that no sweep has written yet."""
    none = F.lit(None).cast("struct<started_at: timestamp, sweep_id: bigint, fetched_at: timestamp, response_id: bigint, pos: int>")
    return trips_info.select(*arr.TRIPS_INFO_COLUMNS, none.alias("first_write"), none.alias("last_write"))


def first_vehicles(vehicle_info: DataFrame) -> DataFrame:
    """A vehicle table without any logged image."""
    return veh.normalized_vehicle_info(vehicle_info).withColumn("entry_count", F.lit(0).cast("bigint"))


def sweep_starts(status: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(sweep_id, started_at) of the day's sweeps; one that goes on keeps its start.

    Answers without a sweep count as one that never ends, though it writes no trips.
    """
    sweeps = status.select("sweep_id", F.col("fetched_at").alias("started_at"), F.lit(True).alias("today"))
    if earlier is not None:
        sweeps = sweeps.unionByName(earlier.withColumn("today", F.lit(False)))
    return sweeps.groupBy("sweep_id").agg(F.min("started_at").alias("started_at"), F.max("today").alias("today")).filter("today").drop("today")


def under_way(sweeps: DataFrame, day: dt.date) -> DataFrame:
    """(_sweep) of a day's sweeps that started before it."""
    return sweeps.filter(local_date("started_at") < F.lit(day)).select(F.col("sweep_id").alias("_sweep"))


def sweep_span(sweeps: DataFrame, earlier: DataFrame | None, day: dt.date) -> tuple[tuple | None, dt.date | None]:
    """(started_at, sweep_id) of the newest sweep so far, and the first date on which one of the day's sweeps started before it."""
    newest = F.max(F.when(F.col("sweep_id").isNotNull(), F.struct(F.unix_micros("started_at"), "sweep_id")))
    every = sweeps.select("sweep_id", "started_at", F.lit(True).alias("today"))
    if earlier is not None:
        every = every.unionByName(earlier.withColumn("today", F.lit(False)))
    started = local_date("started_at")
    return tuple(every.agg(newest, F.min(F.when(F.col("today") & (started < F.lit(day)), started))).first())


def day_changes(scan: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The day's assignment changes; ``earlier`` are changes of sweeps that were under way before it."""
    assigned = arr.assigned_arrivals(scan, with_canceled=True).filter(F.col("trip_id").isNotNull()).withColumn("_new", F.lit(True))
    if earlier is not None:
        # A trip's last change names the vehicle of its last arrival.
        row = F.struct(*arr.CHANGE_COLUMNS)
        last = earlier.groupBy("sweep_id", "trip_id").agg(F.max_by(row, F.struct(*arr.ARRIVAL_ORDER)).alias("r")).select("r.*")
        assigned = assigned.unionByName(last.withColumn("_new", F.lit(False)))
    return arr.vehicle_changes(assigned, ["sweep_id", "trip_id"], arr.ARRIVAL_ORDER).filter("_new").select(*arr.CHANGE_COLUMNS)


def trips_after(trips: DataFrame, changes: DataFrame, sweeps: DataFrame, last_sweep: tuple | None) -> DataFrame:
    """The trip table after a day's changes.

    ``last_sweep`` is (started_at, sweep_id) of the newest sweep so far: only trips that it wrote are active.
    Writes count in the order of their sweeps, even where sweeps overlap.
    """
    order = F.struct(*WRITE)
    day = changes.join(sweeps, "sweep_id").groupBy("trip_id").agg(
        F.min_by(F.struct("route", "canceled"), order).alias("first"), F.min(order).alias("_first_write"),
        F.max_by(F.struct("vehicle", "fetched_at"), order).alias("last"), F.max(order).alias("_last_write"),
    )
    j = trips.withColumn("_known", F.lit(True)).join(day, "trip_id", "full_outer")
    begins = F.coalesce(F.col("_known").isNull() | (F.col("_first_write") < F.col("first_write")), F.lit(False))
    ends = F.col("_last_write").isNotNull() & F.coalesce(F.col("_last_write") > F.col("last_write"), F.lit(True))
    take = lambda when, new, old: F.when(when, F.col(new)).otherwise(F.col(old)).alias(old)
    out = j.select(
        "trip_id", "active", take(begins, "first.canceled", "canceled"), take(begins, "first.route", "route"),
        take(ends, "last.vehicle", "vehicle_number"), take(ends, "last.fetched_at", "vehicle_last_updated"),
        take(begins, "_first_write", "first_write"), take(ends, "_last_write", "last_write"),
    )
    if last_sweep is None:
        return out
    started_at, sweep_id = last_sweep
    wrote = (F.unix_micros("last_write.started_at") == started_at) & (F.col("last_write.sweep_id") == sweep_id)
    return out.withColumn("active", F.coalesce(wrote, F.lit(False)))


def vehicles_after(vehicles: DataFrame, writes: DataFrame) -> DataFrame:
    """The vehicle table after a day's accepted reports, with the number of images logged per vehicle so far.

    Every write logs two images, but for the first of a vehicle that the table didn't have.
    """
    rows = veh.upsert_vehicle_positions(vehicles, writes).withColumn("_key", F.struct("number"))
    logged = vehicles.select(F.struct("number").alias("_key"), F.col("entry_count").alias("_logged"))
    new = writes.groupBy(F.struct(F.col("vehicle").alias("number")).alias("_key")).agg((2 * F.count(F.lit(1))).alias("_new"))
    count = F.coalesce("_logged", F.lit(-1)) + F.coalesce("_new", F.lit(0))
    return rows.join(logged, "_key", "left").join(new, "_key", "left").select(*veh.VEHICLE_COLUMNS, count.alias("entry_count"))
