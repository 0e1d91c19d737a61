"""Schedule tables: the current state of each table and the trip queries on it.

The current state of a table is rebuilt from staged rows of many feeds: for
every key the newest feed carrying the key wins; if that feed holds two or
more different rows for the key, the key is dropped and older feeds do not
fill in.  Rows of unregistered feeds and rows with a null key never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.time import clock_seconds, service_instant, yyyymmdd_date
from headway.operators._util import small_side
from headway.sources.schemas import SCHEDULE_COLUMNS, SCHEDULE_KEYS


def keys_present(keys: list[str] | tuple[str, ...]) -> Column:
    """True when no key column is null."""
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def feed_precedence(registry: DataFrame, consumed: bool | None = None) -> DataFrame:
    """(feed_id, precedence) for registered feeds; later precedence wins.

    Feeds are ordered by date, then version, then feed_id.  With ``consumed``
    set, only feeds whose flag equals it take part.
    """
    reg = registry
    if consumed is not None:
        reg = reg.filter(F.col("consumed") == F.lit(consumed))
    return reg.select("feed_id", F.struct("date", "version", "feed_id").alias("precedence"))


def current_table(staged: DataFrame, table: str, precedence: DataFrame, size_checked: bool = False) -> DataFrame:
    """Current state of one schedule table from its staged rows.

    ``precedence`` holds (feed_id, precedence) of the feeds that take part;
    it is one row per feed, so it is broadcast after a size check (pass
    ``size_checked`` when the caller has already marked it).  The result
    has the table's columns plus ``source_feed_id``.

    One shuffle, on the first key column: both aggregations and the joins
    that follow on that column (trip_id for trips and stop_times) reuse it.
    """
    keys = list(SCHEDULE_KEYS[table])
    values = [c for c in SCHEDULE_COLUMNS[table].names if c not in keys]
    rows = staged.filter(keys_present(keys))
    rows = rows.join(precedence if size_checked else small_side(precedence), "feed_id")
    payload = F.struct(*values) if values else F.struct(F.lit(True).alias("_present"))
    per_feed = (
        rows.repartition(keys[0])
        .groupBy(*keys, "feed_id", "precedence")
        .agg(F.min(payload).alias("lo"), F.max(payload).alias("hi"))
    )
    winner = per_feed.groupBy(*keys).agg(
        F.max_by(F.struct("lo", "hi", "feed_id"), "precedence").alias("w")
    )
    out = winner.filter(F.col("w.lo").eqNullSafe(F.col("w.hi")))
    cols = [F.col(k) for k in keys] + [F.col(f"w.lo.{v}").alias(v) for v in values]
    ordered = [c for c in SCHEDULE_COLUMNS[table].names]
    return out.select(*cols, F.col("w.feed_id").alias("source_feed_id")).select(*ordered, "source_feed_id")


def current_schedule(staged: dict[str, DataFrame], registry: DataFrame, consumed: bool | None = None) -> dict[str, DataFrame]:
    """Current state of every staged table over the chosen feeds."""
    prec = feed_precedence(registry, consumed)
    return {t: current_table(df, t, prec) for t, df in staged.items()}


def trip_stop_times(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Each scheduled call joined to its published trip."""
    t = trips.select("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id")
    c = stop_times.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")
    return c.join(t, "trip_id").select(
        "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
        "route_id", "service_id", "trip_headsign", "direction_id", "shape_id",
    )


def _published_calls(trips: DataFrame, stop_times: DataFrame, cols: list[str]) -> DataFrame:
    return stop_times.select(*cols).join(trips.select("trip_id"), "trip_id", "left_semi")


def trip_endpoints(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """First and last call of every published trip by stop_sequence.

    One aggregation per trip (min_by / max_by) instead of two correlated
    lookups; a trip with one call gives two rows for that call.
    """
    calls = _published_calls(trips, stop_times, ["trip_id", "stop_sequence", "stop_id"])
    call = F.struct("stop_sequence", "stop_id")
    ends = calls.groupBy("trip_id").agg(
        F.min_by(call, "stop_sequence").alias("first"),
        F.max_by(call, "stop_sequence").alias("last"),
    )
    both = ends.select(
        "trip_id",
        F.explode(F.array(
            F.struct(F.lit("first").alias("endpoint"), F.col("first").alias("c")),
            F.struct(F.lit("last").alias("endpoint"), F.col("last").alias("c")),
        )).alias("e"),
    )
    return both.select(
        "trip_id", F.col("e.endpoint").alias("endpoint"),
        F.col("e.c.stop_id").alias("stop_id"), F.col("e.c.stop_sequence").alias("stop_sequence"),
    )


def terminal_stops(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct stops where some published trip starts or ends."""
    return trip_endpoints(trips, stop_times).select("stop_id").distinct()


def terminal_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct (headsign, stop, shape, sequence) of trip first and last calls."""
    ends = trip_endpoints(trips, stop_times)
    t = trips.select("trip_id", "trip_headsign", "shape_id")
    return (
        ends.join(t, "trip_id")
        .select("trip_headsign", "stop_id", "shape_id", "stop_sequence")
        .distinct()
    )


def stops_served(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops with at least one call of a published trip, with trip and call counts.

    Calls are first reduced to (stop_id, trip_id, calls) so the aggregate on
    a busy hub stop is pre-combined per trip before the shuffle on stop_id.
    """
    calls = _published_calls(trips, stop_times, ["trip_id", "stop_id"])
    per_trip = calls.groupBy("stop_id", "trip_id").agg(F.count(F.lit(1)).alias("n"))
    per_stop = per_trip.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("trips_calling"), F.sum("n").alias("calls")
    )
    return stops.select("stop_id", "stop_name").join(per_stop, "stop_id").select(
        "stop_id", "stop_name", "trips_calling", "calls"
    )


def orphan_calls(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls whose trip or stop is not published, one row per missing reference."""
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id")
    no_trip = calls.join(trips.select("trip_id"), "trip_id", "left_anti").withColumn("missing", F.lit("trip"))
    s = stops.select(F.col("stop_id").alias("_sid"))
    no_stop = (
        calls.join(s, calls["stop_id"] == s["_sid"], "left_anti")
        .withColumn("missing", F.lit("stop"))
    )
    return no_trip.unionByName(no_stop)


def trip_spans(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per published trip: calls, first departure and last arrival in clock seconds."""
    calls = _published_calls(trips, stop_times, ["trip_id", "stop_sequence", "arrival_time", "departure_time"])
    agg = calls.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min_by("departure_time", "stop_sequence").alias("dep"),
        F.max_by("arrival_time", "stop_sequence").alias("arr"),
    )
    last = clock_seconds("arr")
    return agg.join(trips.select("trip_id", "route_id"), "trip_id").select(
        "trip_id", "route_id", "calls",
        clock_seconds("dep").alias("first_departure_s"),
        last.alias("last_arrival_s"),
        F.when(last.isNotNull(), last >= 86400).alias("past_midnight"),
    )


def service_times(stop_times: DataFrame, service_date: Column, rollover: bool = False) -> DataFrame:
    """Every call's arrival clock placed on a service date as an instant."""
    return stop_times.select(
        "trip_id", "stop_sequence", "arrival_time",
        service_instant("arrival_time", service_date, rollover).alias("arrival_at"),
    )


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date, added) for every date on which a service runs.

    Exceptions of type 2 take a date from the weekly calendar and those of type 1
    add one; ``added`` marks dates that only an exception makes run.
    """
    runs = F.array(*[F.col(d) == 1 for d in WEEKDAYS])
    weekly = (
        calendar.select("service_id", yyyymmdd_date("start_date").alias("start"), yyyymmdd_date("end_date").alias("end"), runs.alias("runs"))
        .filter(F.col("start") <= F.col("end"))
        .select("service_id", "runs", F.explode(F.sequence("start", "end")).alias("date"))
        .filter(F.get("runs", F.weekday("date")))
        .select("service_id", "date", F.lit(True).alias("weekly"))
    )
    exceptions = calendar_dates.select("service_id", yyyymmdd_date("date").alias("date"), "exception_type").filter(
        F.col("date").isNotNull() & F.col("exception_type").isin(1, 2)
    )
    both = weekly.join(exceptions, ["service_id", "date"], "full_outer")
    return both.filter(F.col("exception_type").isNull() | (F.col("exception_type") == 1)).select(
        "service_id", "date", F.col("weekly").isNull().alias("added")
    )
