"""History of arrivals at stops, from the boards that announced them, and what it tells about punctuality.

Every sweep lists a stop's coming arrivals anew, so one arrival is announced many times.  Its listings are
summed up as the first, the last and their number.  Summaries of different boards merge into those of all of
them, so a history goes on from new boards alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.ids import numeric_id, trimmed
from headway.functions.time import clock_seconds, local_date, local_seconds
from headway.operators import arrivals as arr

ARRIVAL = ["stop", "trip_id", "arrival_date"]
LISTED = ["arrival_at", "vehicle", "route_number", "direction", "canceled"]
DAY, HOUR = 86_400, 3_600
SWEEP = 20  # minutes between two boards of a stop


def listings(scan: DataFrame, *more: Column) -> DataFrame:
    """Listings by the arrival they announce: stop, trip and local date.

    A trip that calls twice at a stop in a day counts as one arrival.  Listings without a stop, a numeric trip or
    an instant are left out.
    """
    rows = arr.arrival_rows(
        scan, numeric_id("trip").alias("trip_id"), "fetched_at", "direction", arr.canceled_flag("canceled").alias("canceled"), *more
    ).filter((F.col("stop") != "") & F.col("trip_id").isNotNull() & F.col("arrival_at").isNotNull())
    return rows.withColumn("arrival_date", local_date("arrival_at"))


def listing_summaries(scan: DataFrame) -> DataFrame:
    """Per arrival: its first and last listing, in fetch order, and how many there are."""
    listing = F.struct(*arr.ARRIVAL_ORDER, *LISTED)
    return listings(scan).groupBy(*ARRIVAL).agg(
        F.min_by(listing, F.struct(*arr.ARRIVAL_ORDER)).alias("first"), F.max_by(listing, F.struct(*arr.ARRIVAL_ORDER)).alias("last"),
        F.count(F.lit(1)).alias("listings"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of different boards as one per arrival."""
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in arr.ARRIVAL_ORDER])
    return summaries.groupBy(*ARRIVAL).agg(
        F.min_by("first", order("first")).alias("first"), F.max_by("last", order("last")).alias("last"), F.sum("listings").alias("listings")
    )


def arrival_history(summaries: DataFrame) -> DataFrame:
    """One row per arrival: what its last listing said, and the instant that the first one gave."""
    return summaries.select(
        *ARRIVAL, *[F.col(f"last.{c}").alias(c) for c in LISTED], F.col("last.fetched_at").alias("last_listed_at"),
        F.col("first.arrival_at").alias("first_arrival_at"), "listings",
    ).select("stop", "trip_id", "arrival_date", *LISTED, "last_listed_at", "first_arrival_at", "listings")


def _served(history: DataFrame) -> DataFrame:
    return history.filter(F.col("vehicle").isNotNull() & ~F.col("canceled"))


def stop_delays(history: DataFrame, calls: DataFrame) -> DataFrame:
    """Per stop and hour of the scheduled call: arrivals and their mean, least and greatest delay in seconds.

    ``calls`` (trip_id, stop_id, arrival_time) recur daily.  An arrival belongs to the trip's nearest call at
    the stop in time of day, round midnight if need be, and to the earlier of two equally near.
    """
    clock = clock_seconds("arrival_time")
    timed = calls.select("trip_id", "stop_id", (clock % DAY).alias("s")).filter(clock < 30 * HOUR)
    # All of a trip's calls at one stop: a few instants.
    timed = timed.groupBy("trip_id", "stop_id").agg(F.collect_set("s").alias("calls"))
    reported = _served(history).select("trip_id", F.col("stop").alias("stop_id"), F.pmod(local_seconds("arrival_at"), F.lit(DAY)).alias("r"))

    def delay(s):
        """From half a day early (left out) to half a day late."""
        return F.lit(DAY // 2) - F.pmod(F.lit(DAY // 2) - F.col("r") + s, F.lit(DAY))

    nearest = F.array_min(F.transform("calls", lambda s: F.struct(F.abs(delay(s)).alias("off"), (-delay(s)).alias("early"), s.alias("s"))))
    delays = reported.join(timed, ["trip_id", "stop_id"]).select("stop_id", nearest.alias("n")).select(
        "stop_id", F.floor(F.col("n.s") / HOUR).cast("int").alias("hour"), (-F.col("n.early")).cast("bigint").alias("delay")
    )
    return delays.groupBy("stop_id", "hour").agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("delay").alias("mean_delay_s"), F.min("delay").alias("min_delay_s"), F.max("delay").alias("max_delay_s")
    )


def route_headway(history: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per route and local hour: gaps in seconds between consecutive arrivals at the terminal stops.

    Gaps are taken within a stop, route, direction and date, so a crowded stop is spread over as many tasks as
    it has routes and dates.
    """
    at_terminals = _served(history).filter(F.col("route_number").isNotNull()).join(
        terminals.select(F.col("stop_id").alias("stop")), "stop", "left_semi"
    )
    before = F.lag("arrival_at").over(Window.partitionBy("stop", "route_number", "direction", "arrival_date").orderBy("arrival_at"))
    gap = F.floor((F.unix_micros("arrival_at") - F.unix_micros(before)) / 1_000_000).cast("bigint")
    hour = F.floor(F.pmod(local_seconds("arrival_at"), F.lit(DAY)) / HOUR).cast("int")
    gaps = at_terminals.select(F.col("route_number").alias("route"), hour.alias("hour"), gap.alias("gap")).filter(F.col("gap").isNotNull())
    return gaps.groupBy("route", "hour").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_s"), F.min("gap").alias("min_gap_s"), F.max("gap").alias("max_gap_s")
    )


def forecast_accuracy(scan: DataFrame) -> DataFrame:
    """Error of announced arrival times, per route, ``estimated`` text and minutes before the arrival.

    An arrival's last listing gives its true time if it was fetched at most a sweep before it; all earlier listings
    are forecasts.  Arrivals that were canceled or had no vehicle tell nothing, nor do forecasts made after them.
    """
    last = F.max(F.struct(*arr.ARRIVAL_ORDER, *LISTED)).over(Window.partitionBy(*ARRIVAL))
    rows = listings(scan, trimmed("estimated").alias("estimated")).withColumn("last", last)
    micros = lambda c: F.unix_micros(F.col(c))
    minute = 60_000_000
    known = F.col("last.vehicle").isNotNull() & ~F.col("last.canceled") & (micros("last.arrival_at") - micros("last.fetched_at") <= SWEEP * minute)
    earlier = F.struct(*arr.ARRIVAL_ORDER) < F.struct(*[F.col(f"last.{c}") for c in arr.ARRIVAL_ORDER])
    lead = micros("last.arrival_at") - micros("fetched_at")
    forecasts = rows.filter(known & earlier & (lead >= 0)).select(
        F.col("last.route_number").alias("route"), "estimated", (F.floor(lead / (SWEEP * minute)) * SWEEP).cast("bigint").alias("lead_min"),
        ((micros("arrival_at") - micros("last.arrival_at")) / 1_000_000).alias("error"),
    )
    return forecasts.groupBy("route", "estimated", "lead_min").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("mean_error_s"), F.avg(F.abs("error")).alias("mean_abs_error_s")
    )
