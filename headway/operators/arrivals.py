"""Arrivals flow: rider rows, assignment changes, trip table updates, rosters.

An arrivals sweep asks every terminal stop for its upcoming arrivals.  Each
arrival names the trip and the vehicle serving it; a change of vehicle for a
trip is an assignment change, which updates the trip table.  The roster is
the set of vehicles on active trips of a route.

Arrival order is (fetched_at, response_id, pos): fetch time first, then the
landing order, then the position in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.ids import normalize_id, numeric_id, trimmed
from headway.functions.time import arrival_instant, clock_label, wait_label

ARRIVAL_ORDER = ["fetched_at", "response_id", "pos"]
CHANGE_COLUMNS = ["response_id", "pos", "sweep_id", "fetched_at", "trip_id", "vehicle", "route", "canceled"]
TRIPS_INFO_COLUMNS = ["trip_id", "active", "canceled", "route", "vehicle_number", "vehicle_last_updated"]


def canceled_flag(c: Column | str) -> Column:
    """True only when the canceled text, trimmed, is '1'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(trimmed(c) == "1", F.lit(False))


def normalize_fields(scan: DataFrame) -> DataFrame:
    """Normalized route and vehicle texts and a boolean canceled flag."""
    return scan.select(
        "response_id", "pos", normalize_id("route").alias("route"), normalize_id("vehicle").alias("vehicle"),
        canceled_flag("canceled").alias("canceled"),
    )


def arrival_rows(scan: DataFrame, *more: Column | str) -> DataFrame:
    """Rider view of every parsed arrival, and any further columns; the placeholder vehicle becomes null."""
    return scan.select(
        "response_id", "pos", trimmed("stop").alias("stop"),
        F.col("id").try_cast("int").alias("arrival_id"),
        F.when(F.col("vehicle") == "???", F.lit(None).cast("string")).otherwise(normalize_id("vehicle")).alias("vehicle"),
        arrival_instant("date", "stop_time").alias("arrival_at"),
        normalize_id("route").alias("route_number"),
        F.col("headsign").alias("route_name"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        *more,
    )


def arrival_times(scan: DataFrame) -> DataFrame:
    return scan.select("response_id", "pos", "date", "stop_time", arrival_instant("date", "stop_time").alias("arrival_at"))


def assigned_arrivals(scan: DataFrame, with_canceled: bool = False) -> DataFrame:
    """Arrivals naming a real vehicle (the '???' placeholder dropped)."""
    kept = scan.filter(F.col("vehicle").isNull() | (F.col("vehicle") != "???"))
    cols = [
        "response_id", "pos", "sweep_id", "fetched_at",
        numeric_id("trip").alias("trip_id"),
        normalize_id("vehicle").alias("vehicle"),
        normalize_id("route").alias("route"),
    ]
    if with_canceled:
        cols.append(canceled_flag("canceled").alias("canceled"))
    return kept.select(*cols)


def assignment_changes(scan: DataFrame, scope: str = "sweep", order: list[str] | None = None) -> DataFrame:
    """Keep an arrival when its vehicle differs from the trip's previous one.

    With scope 'sweep' the memory of the previous vehicle starts afresh in
    every sweep; with 'lifetime' it spans all sweeps.  A, A, B, A gives
    A, B, A.  Null vehicles compare equal to each other.
    """
    if scope not in ("sweep", "lifetime"):
        raise ValueError("scope must be 'sweep' or 'lifetime'")
    a = assigned_arrivals(scan, with_canceled=True).filter(F.col("trip_id").isNotNull())
    part = ["sweep_id", "trip_id"] if scope == "sweep" else ["trip_id"]
    return vehicle_changes(a, part, order or ARRIVAL_ORDER).select(*CHANGE_COLUMNS)


def vehicle_changes(assigned: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Rows whose vehicle differs from the one before, or that have none before, within a partition."""
    w = Window.partitionBy(*part).orderBy(*order)
    prev = F.lag(F.struct(F.col("vehicle").alias("v")), 1).over(w)
    return assigned.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col("vehicle"))
    ).drop("_prev")


def deactivate_trips(trips_info: DataFrame) -> DataFrame:
    """Clear the active flag on every trip; all else stays."""
    return trips_info.select(
        "trip_id", F.lit(False).alias("active"), "canceled", "route", "vehicle_number", "vehicle_last_updated"
    )


def upsert_trip_assignments(trips_info: DataFrame, changes: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Apply assignment changes to the trip table.

    Per trip, the first change supplies route and canceled of a new trip and
    the last change supplies vehicle and update time.  Known trips keep
    their route and canceled values.  Changed trips become active.
    """
    order = order or ARRIVAL_ORDER
    o = F.struct(*order)
    per_trip = changes.groupBy("trip_id").agg(
        F.min_by(F.struct("route", "canceled"), o).alias("first"),
        F.max_by(F.struct("vehicle", "fetched_at"), o).alias("last"),
    )
    t = trips_info.select(*TRIPS_INFO_COLUMNS).withColumn("_known", F.lit(True))
    j = t.join(per_trip, "trip_id", "full_outer")
    changed = F.col("last").isNotNull()
    return j.select(
        "trip_id",
        F.when(changed, F.lit(True)).otherwise(F.col("active")).alias("active"),
        F.when(F.col("_known").isNull(), F.col("first.canceled")).otherwise(F.col("canceled")).alias("canceled"),
        F.when(F.col("_known").isNull(), F.col("first.route")).otherwise(F.col("route")).alias("route"),
        F.when(changed, F.col("last.vehicle")).otherwise(F.col("vehicle_number")).alias("vehicle_number"),
        F.when(changed, F.col("last.fetched_at")).otherwise(F.col("vehicle_last_updated")).alias("vehicle_last_updated"),
    )


def active_vehicles_on_route(trips_info: DataFrame, route: str | None = "3") -> DataFrame:
    """Distinct normalized vehicles on active trips of a route (None: all routes)."""
    t = trips_info.filter(F.col("active") == F.lit(True))
    if route is not None:
        t = t.filter(F.col("route") == F.lit(route))
    return t.select(normalize_id("vehicle_number").alias("vehicle_number")).distinct()


def first_sweep(responses_status: DataFrame) -> DataFrame:
    """The sweep whose earliest fetch is least (then lowest sweep_id), as one row."""
    s = responses_status.filter((F.col("kind") == "arrivals") & F.col("sweep_id").isNotNull()).groupBy("sweep_id").agg(
        F.min("fetched_at").alias("started_at")
    )
    return s.agg(F.min_by("sweep_id", F.struct("started_at", "sweep_id")).alias("sweep_id"))


def roster_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label vehicles 'added', 'removed' or 'kept' between two rosters (null matches null)."""
    p = previous.select(F.col("vehicle_number").alias("p"), F.lit(True).alias("in_p"))
    c = current.select(F.col("vehicle_number").alias("c"), F.lit(True).alias("in_c"))
    j = p.join(c, p["p"].eqNullSafe(c["c"]), "full_outer")
    return j.select(
        F.coalesce("p", "c").alias("vehicle_number"),
        F.when(F.col("in_p").isNull(), "added").when(F.col("in_c").isNull(), "removed").otherwise("kept").alias("change"),
    )


def roster_counts(diff: DataFrame) -> DataFrame:
    """Vehicles added and removed, and the size of the new roster."""
    return diff.agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "removed").alias("removed"),
        F.count_if(F.col("change").isin("added", "kept")).alias("total"),
    )


def sweep_update_counts(arrival_responses: DataFrame, changes: DataFrame) -> DataFrame:
    """Assignment writes per sweep and stop, per sweep, and overall.

    ``arrival_responses`` has one row per distinct arrivals response with
    sweep_id and request_key; responses without changes count 0.
    """
    per_resp = changes.groupBy("response_id").agg(F.count(F.lit(1)).alias("n"))
    r = arrival_responses.select("response_id", "sweep_id", F.col("request_key").alias("stop_id"))
    j = r.join(per_resp, "response_id", "left").fillna(0, subset=["n"])
    g = j.rollup("sweep_id", "stop_id").agg(F.sum("n").cast("bigint").alias("updates"), F.grouping_id().alias("gid"))
    return g.select(
        "sweep_id", "stop_id",
        F.when(F.col("gid") == 0, "stop").when(F.col("gid") == 1, "sweep").otherwise("all").alias("level"),
        "updates",
    )


def sweep_coverage(status: DataFrame) -> DataFrame:
    """Per arrivals sweep: start, stops asked, and usable, empty or failed answers."""
    a = status.filter(F.col("kind") == "arrivals")
    return a.groupBy("sweep_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count_distinct("request_key").alias("stops_asked"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status").isin("error", "malformed", "no_body")).alias("failed"),
    )


def touch_if_changed(trips_info: DataFrame, assigned: DataFrame, canceled: DataFrame | None = None) -> DataFrame:
    """Refresh a trip's update time only when its assignment really changed.

    ``assigned`` comes from :func:`assigned_arrivals` with ``with_canceled``.
    The last arrival of each trip gives the new values.
    """
    o = F.struct(*ARRIVAL_ORDER)
    new = (
        assigned.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max_by(F.struct("vehicle", "route", "canceled", "fetched_at"), o).alias("n"))
        .select(
            "trip_id", F.lit(True).alias("n_active"), F.col("n.canceled").alias("n_canceled"),
            F.col("n.route").alias("n_route"), F.col("n.vehicle").alias("n_vehicle"), F.col("n.fetched_at").alias("n_time"),
        )
    )
    old = trips_info.select(*TRIPS_INFO_COLUMNS).withColumn("_old", F.lit(True))
    j = old.join(new, "trip_id", "full_outer")
    same = F.struct("active", "canceled", "route", "vehicle_number").eqNullSafe(
        F.struct(
            F.col("n_active").alias("active"), F.col("n_canceled").alias("canceled"),
            F.col("n_route").alias("route"), F.col("n_vehicle").alias("vehicle_number"),
        )
    )
    use_old = F.col("n_active").isNull() | (F.col("_old").isNotNull() & same)
    return j.select(
        "trip_id",
        F.when(use_old, F.col("active")).otherwise(F.col("n_active")).alias("active"),
        F.when(use_old, F.col("canceled")).otherwise(F.col("n_canceled")).alias("canceled"),
        F.when(use_old, F.col("route")).otherwise(F.col("n_route")).alias("route"),
        F.when(use_old, F.col("vehicle_number")).otherwise(F.col("n_vehicle")).alias("vehicle_number"),
        F.when(use_old, F.col("vehicle_last_updated")).otherwise(F.col("n_time")).alias("vehicle_last_updated"),
    )


def latest_ok_responses(status: DataFrame) -> DataFrame:
    """Per stop (request_key), its latest arrivals response with status 'ok'."""
    ok = status.filter((F.col("kind") == "arrivals") & (F.col("status") == "ok"))
    return ok.groupBy(F.col("request_key").alias("stop")).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )


def arrival_board(latest: DataFrame, rows: DataFrame, keep_position: bool = False) -> DataFrame:
    """Arrivals of each stop's latest readable response, earliest first.

    ``latest`` is (stop, response_id); ``rows`` are :func:`arrival_rows`.
    """
    j = rows.drop("stop").join(latest, "response_id")
    w = Window.partitionBy("response_id").orderBy(F.col("arrival_at").asc_nulls_last(), "pos")
    b = j.withColumn("position", F.row_number().over(w).cast("int"))
    cols = ["stop", "position", "response_id", "arrival_id", "vehicle", "arrival_at", "route_number", "route_name"]
    if keep_position:
        cols += ["latitude", "longitude"]
    return b.select(*cols)


def arrival_labels(board: DataFrame, as_of: Column) -> DataFrame:
    """Local clock text and an unsigned wait in words for board arrivals."""
    return board.select(
        "stop", "position", clock_label("arrival_at").alias("clock"), wait_label("arrival_at", as_of).alias("wait")
    )
