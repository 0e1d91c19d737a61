"""The dated timetable: scheduled departures at every stop, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.ids import numeric_id
from headway.functions.time import clock_seconds, instant_on

LAST_CLOCK = 30 * 3600  # clocks from here on belong to no service day


def route_numbers(routes: DataFrame) -> DataFrame:
    """(route_id, route_number) by numeric id; of ids that are equal as numbers the lowest text counts."""
    numbered = routes.withColumn("_number", numeric_id("route_id")).filter(F.col("_number").isNotNull())
    return numbered.groupBy(F.col("_number").alias("route_id")).agg(F.min_by("route_short_name", "route_id").alias("route_number"))


def boarding_calls(stop_times: DataFrame) -> DataFrame:
    """Calls at which riders can board, with ``departure_s``: all but a trip's last, those without pickup and bad clocks."""
    last = F.max("stop_sequence").over(Window.partitionBy("trip_id"))
    boards = (F.col("stop_sequence") < F.col("_last")) & F.col("stop_id").isNotNull() & ~F.col("pickup_type").eqNullSafe(1)
    calls = stop_times.withColumn("_last", last).filter(boards).withColumn("departure_s", clock_seconds("departure_time"))
    return calls.filter(F.col("departure_s") < LAST_CLOCK).select("trip_id", "stop_sequence", "stop_id", "stop_headsign", "departure_s")


def stop_timetable(trips: DataFrame, stop_times: DataFrame, routes: DataFrame, days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per service day from ``first`` to ``last``, trip that runs on it and call at which riders can board.

    A trip carries its dates as an array until its calls have joined it, so that dated rows are never shuffled.
    """
    dates = days.filter(F.col("date").between(F.lit(first), F.lit(last))).groupBy("service_id").agg(F.collect_set("date").alias("dates"))
    running = trips.select("trip_id", "route_id", "service_id", "trip_headsign").join(dates, "service_id").join(route_numbers(routes), "route_id", "left")
    dated = boarding_calls(stop_times).join(running, "trip_id").withColumn("service_date", F.explode("dates"))
    return dated.select(
        "service_date", "trip_id", "stop_sequence", "stop_id", instant_on(F.col("service_date"), F.col("departure_s")).alias("departs_at"),
        "route_number", F.coalesce("stop_headsign", "trip_headsign").alias("headsign"),
    )
