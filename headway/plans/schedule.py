"""Schedule jobs: rebuild the current tables and answer trip and stop queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.functions.names import search_name
from headway.functions.time import day_code as day_code_of
from headway.functions.time import local_date, service_instant, yyyymmdd_date
from headway.operators import rider
from headway.operators import schedule as sch
from headway.operators import timetable
from headway.plans.inputs import Inputs, instant
from headway.session import warehouse_root
from headway.sources.schemas import SCHEDULE_KEYS, SCHEDULE_TABLES


def write_schedule(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write schedule tables sorted by key (for min/max skipping); return their paths.

    The seven writes are independent and run side by side.
    """
    def job(t: str, df: DataFrame):
        keys = list(SCHEDULE_KEYS[t])
        return lambda: storage.write_version(df.sortWithinPartitions(*keys), root, f"schedule/{t}")

    return storage.write_all({t: job(t, df) for t, df in tables.items()})


def refresh_terminal_stops(spark: SparkSession, trips: DataFrame, stop_times: DataFrame, root: str) -> DataFrame:
    """Recompute and store the terminal stops from stored trips and stop_times."""
    return storage.store(sch.terminal_stops(trips, stop_times), root, "terminal_stops")


def rebuild_schedule_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all seven tables from every staged feed; store them and terminal stops.

    Returns the stored stop_times with the feed each row came from.
    """
    inp = Inputs(spark, folder)
    root = warehouse_root(spark)
    tables = {t: inp.current(t) for t in SCHEDULE_TABLES}
    paths = write_schedule(tables, root)
    stored = {t: spark.read.parquet(p) for t, p in paths.items()}
    refresh_terminal_stops(spark, stored["trips"], stored["stop_times"], root)
    keys = list(SCHEDULE_KEYS["stop_times"])
    rest = [c for c in stored["stop_times"].columns if c not in keys]
    return stored["stop_times"].select(*keys, *rest)


def terminal_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stops where some trip starts or ends; stored as the sweep's stop list."""
    inp = Inputs(spark, folder)
    return refresh_terminal_stops(spark, inp.current("trips"), inp.current("stop_times"), warehouse_root(spark))


def trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last call (by stop_sequence) of every published trip."""
    inp = Inputs(spark, folder)
    return sch.trip_endpoints(inp.current("trips"), inp.current("stop_times"))


def terminal_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct headsign, stop, shape and sequence of trip first and last calls."""
    inp = Inputs(spark, folder)
    return sch.terminal_patterns(inp.current("trips"), inp.current("stop_times"))


def trip_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every current call joined to its published trip."""
    inp = Inputs(spark, folder)
    return sch.trip_stop_times(inp.current("trips"), inp.current("stop_times"))


def stops_served(spark: SparkSession, folder: str) -> DataFrame:
    """Stops with calls of published trips, with distinct trips and calls."""
    inp = Inputs(spark, folder)
    return sch.stops_served(inp.current("trips"), inp.current("stop_times"), inp.current("stops"))


def orphan_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose trip or stop is not published: a referential check of the schedule."""
    inp = Inputs(spark, folder)
    return sch.orphan_calls(inp.current("trips"), inp.current("stop_times"), inp.current("stops"))


def trip_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: calls, first departure and last arrival in clock seconds, past-midnight flag."""
    inp = Inputs(spark, folder)
    return sch.trip_spans(inp.current("trips"), inp.current("stop_times"))


def service_time(spark: SparkSession, folder: str, service_date: dt.date = dt.date(2026, 2, 10),
                 rollover: bool = False) -> DataFrame:
    """Every scheduled arrival clock placed on a service date as an instant."""
    inp = Inputs(spark, folder)
    return sch.service_times(inp.current("stop_times"), F.lit(service_date), rollover)


def active_vehicles_by_schedule(spark: SparkSession, folder: str,
                                as_of: str | dt.datetime = "2026-02-02T10:20:00Z",
                                rollover: bool = False) -> DataFrame:
    """Vehicles recently assigned to a trip with a scheduled call within an hour of ``as_of``.

    Recent means updated strictly after ``as_of`` minus 35 minutes.  Calls
    are placed on ``as_of``'s local date (and the days either side with
    ``rollover``) and must lie strictly within one hour of it.
    """
    inp = Inputs(spark, folder)
    at = instant(as_of)
    day = local_date(at)
    trips = inp.current("trips")
    calls = sch._published_calls(trips, inp.current("stop_times"), ["trip_id", "arrival_time"])
    shifts = [-1, 0, 1] if rollover else [0]
    placed = calls.select(
        "trip_id",
        F.explode(F.array(*[
            service_instant("arrival_time", F.date_add(day, s), rollover) for s in shifts
        ])).alias("at"),
    )
    near = placed.filter(
        (F.col("at") > F.timestamp_add("HOUR", F.lit(-1), at)) & (F.col("at") < F.timestamp_add("HOUR", F.lit(1), at))
    ).select("trip_id")
    recent = inp.trips_info.filter(F.col("vehicle_last_updated") > F.timestamp_add("MINUTE", F.lit(-35), at))
    return recent.join(near, "trip_id", "left_semi").select("vehicle_number").distinct()


def day_code(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday code of every distinct service exception date."""
    inp = Inputs(spark, folder)
    d = inp.staged["calendar_dates"].select("date").distinct()
    parsed = d.select("date", yyyymmdd_date("date").alias("_d")).filter(F.col("_d").isNotNull())
    return parsed.select("date", day_code_of("_d").alias("day_code"))


def stops_in_box(spark: SparkSession, folder: str, south: float = 21.30, north: float = 21.32,
                 west: float = -157.87, east: float = -157.85, only_stop: str | None = None) -> DataFrame:
    """Current stops strictly inside a latitude/longitude box (rider map view)."""
    inp = Inputs(spark, folder)
    return rider.stops_in_box(inp.current("stops"), south, north, west, east, only_stop)


def stop_names_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Stop names as published and as riders search for them: trimmed, lower case, with diacritics."""
    stops = Inputs(spark, folder).current("stops")
    return stops.select("stop_id", "stop_name", search_name(F.col("stop_name")).alias("search_name"))


def service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which each service runs, by the weekly calendar and its exceptions."""
    inp = Inputs(spark, folder)
    return sch.service_days(inp.current("calendar"), inp.current("calendar_dates"))


def stop_timetable(spark: SparkSession, folder: str, first_date: dt.date = dt.date(2026, 2, 2),
                   last_date: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Every scheduled departure at every stop from ``first_date`` to ``last_date``; stored by date for lookups."""
    inp = Inputs(spark, folder)
    days = sch.service_days(inp.current("calendar"), inp.current("calendar_dates"))
    table = timetable.stop_timetable(inp.current("trips"), inp.current("stop_times"), inp.current("routes"), days, first_date, last_date)
    stored = storage.store(table.hint("rebalance", F.col("service_date")), warehouse_root(spark), "stop_timetable", ["service_date"])
    return stored.select(*table.columns)
