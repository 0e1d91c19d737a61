"""Fleet jobs: trip assignments, rosters, vehicle reports, cadence and writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_date
from headway.operators import arrivals as arr
from headway.operators import vehicles as veh
from headway.plans.inputs import Inputs, instant
from headway.session import warehouse_root
from headway.sources import responses as resp


def assignment_changes(spark: SparkSession, folder: str, scope: str = "sweep") -> DataFrame:
    """Arrivals whose vehicle differs from the trip's previous one (per sweep or lifetime)."""
    return arr.assignment_changes(Inputs(spark, folder).scanned_arrivals, scope)


def deactivate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip table with every trip inactive, as at the start of a sweep."""
    return arr.deactivate_trips(Inputs(spark, folder).trips_info)


def upsert_trip_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Trip table after applying all assignment changes."""
    inp = Inputs(spark, folder)
    return arr.upsert_trip_assignments(inp.trips_info, arr.assignment_changes(inp.scanned_arrivals, "sweep"))


def active_vehicles_on_route(spark: SparkSession, folder: str, route: str | None = "3") -> DataFrame:
    """Distinct normalized vehicles on active trips of a route (None: all)."""
    return arr.active_vehicles_on_route(Inputs(spark, folder).trips_info, route)


def _roster_diff(inp: Inputs, route: str | None) -> DataFrame:
    previous = arr.active_vehicles_on_route(inp.trips_info, route)
    first = arr.first_sweep(inp.arrival_status)
    arrivals = resp.explode_arrivals(inp.arrival_docs.join(first, "sweep_id", "left_semi"))
    changes = arr.assignment_changes(arrivals, "sweep")
    state = arr.upsert_trip_assignments(arr.deactivate_trips(inp.trips_info), changes)
    return arr.roster_diff(previous, arr.active_vehicles_on_route(state, route))


def roster_diff(spark: SparkSession, folder: str, route: str | None = "3") -> DataFrame:
    """Roster before and after the first arrivals sweep: added, removed, kept."""
    return _roster_diff(Inputs(spark, folder), route)


def roster_counts(spark: SparkSession, folder: str, route: str | None = "3") -> DataFrame:
    """Vehicles added and removed by the first sweep, and the new roster size."""
    return arr.roster_counts(_roster_diff(Inputs(spark, folder), route))


def sweep_update_counts(spark: SparkSession, folder: str, scope: str = "sweep") -> DataFrame:
    """Assignment writes per sweep and stop, per sweep, and overall."""
    inp = Inputs(spark, folder)
    return arr.sweep_update_counts(inp.arrival_status, inp.changes(scope))


def touch_if_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Trip table refreshed only where an assignment really changed."""
    inp = Inputs(spark, folder)
    return arr.touch_if_changed(inp.trips_info, arr.assigned_arrivals(inp.scanned_arrivals, with_canceled=True))


def sweep_order(status: DataFrame) -> DataFrame:
    """Arrivals sweeps with their start and rank (by start, then sweep_id)."""
    s = status.filter((F.col("kind") == "arrivals") & F.col("sweep_id").isNotNull()).groupBy("sweep_id").agg(
        F.min("fetched_at").alias("started_at")
    )
    # One row per sweep (one every 20 minutes, about 26k a year): a small
    # table, so numbering it in one ordered window is cheap.
    w = Window.orderBy("started_at", "sweep_id")
    return s.withColumn("sweep_rank", F.row_number().over(w))


SWEEP_ORDER = ["sweep_rank", "fetched_at", "response_id", "pos"]


def trip_versions(trips_info: DataFrame, c: DataFrame) -> DataFrame:
    """Every state of every trip, with the sweeps between which it holds.

    ``since_rank`` is the sweep that wrote the row (0: the table before the
    first sweep) and ``until_rank`` the sweep that replaced it (null: none).
    A trip has at most one row per sweep.
    """
    o = F.struct(*SWEEP_ORDER)
    written = c.groupBy("trip_id", F.col("sweep_rank").alias("since_rank")).agg(
        F.min_by(F.struct("canceled", "route"), o).alias("first"), F.max_by(F.struct("vehicle", "fetched_at"), o).alias("last"),
    ).select("trip_id", "since_rank", F.lit(True).alias("active"), "first", F.col("last.vehicle").alias("vehicle_number"),
             F.col("last.fetched_at").alias("vehicle_last_updated"))
    before = trips_info.select("trip_id", F.lit(0).alias("since_rank"), "active", F.struct("canceled", "route").alias("first"),
                               "vehicle_number", "vehicle_last_updated")
    by_sweep = Window.partitionBy("trip_id").orderBy("since_rank")
    # Route and canceled keep the values of a trip's first row.
    return before.unionByName(written).select(
        "trip_id", "active", F.first("first").over(by_sweep).alias("first"), "vehicle_number", "vehicle_last_updated", "since_rank",
        F.lead("since_rank").over(by_sweep).alias("until_rank"),
    ).select("trip_id", "active", "first.canceled", "first.route", "vehicle_number", "vehicle_last_updated", "since_rank", "until_rank")


def trips_after_sweep(versions: DataFrame, sweep_rank: int) -> DataFrame:
    """The trip table as it stood after a sweep (0: before the first), from :func:`trip_versions`."""
    holds = (F.col("since_rank") <= sweep_rank) & (F.col("until_rank").isNull() | (F.col("until_rank") > sweep_rank))
    active = F.col("active") if sweep_rank == 0 else F.col("since_rank") == sweep_rank
    return versions.filter(holds).select(
        "trip_id", active.alias("active"), "canceled", "route", "vehicle_number", "vehicle_last_updated"
    )


STATE = ["active", "canceled", "route", "vehicle_number", "vehicle_last_updated"]


def assignment_intervals(versions: DataFrame, sweeps: int) -> DataFrame:
    """A row for each run of sweeps after which a trip's state was the same, from :func:`trip_versions`.

    ``from_sweep`` and ``to_sweep`` are the first and last of them (0: before the first sweep); ``to_sweep`` is
    null if the state still holds after the last of the ``sweeps``.
    """
    since, until = F.col("since_rank"), F.coalesce(F.col("until_rank"), F.lit(sweeps + 1))
    # The sweep that writes a trip leaves it active; the next one, unless it writes it too, doesn't.
    written = F.struct(since.alias("from_sweep"), since.alias("last"), F.col("active").alias("active"))
    idle = F.struct((since + 1).alias("from_sweep"), (until - 1).alias("last"), F.lit(False).alias("active"))
    parts = versions.withColumn("p", F.explode(F.filter(F.array(written, idle), lambda p: p["from_sweep"] <= p["last"])))
    parts = parts.select("trip_id", "p.from_sweep", "p.last", F.struct(F.col("p.active").alias("active"), *STATE[1:]).alias("state"))
    # Neighbours with equal states are one run; a trip has at most two parts a sweep.
    along = Window.partitionBy("trip_id").orderBy("from_sweep")
    new = parts.withColumn("new", (~F.lag("state").over(along).eqNullSafe(F.col("state"))).cast("int"))
    runs = new.withColumn("run", F.sum("new").over(along)).groupBy("trip_id", "run").agg(
        F.min("from_sweep").cast("bigint").alias("from_sweep"), F.max("last").cast("bigint").alias("last"), F.first("state").alias("state")
    )
    return runs.select("trip_id", "from_sweep", F.when(F.col("last") < sweeps, F.col("last")).alias("to_sweep"), "state.*")


def trips_at_sweep(history: DataFrame, sweep: int) -> DataFrame:
    """The trip table as it stood after a sweep (0: before the first), from :func:`assignment_intervals`."""
    holds = (F.col("from_sweep") <= sweep) & (F.col("to_sweep").isNull() | (F.col("to_sweep") >= sweep))
    return history.filter(holds).select("trip_id", *STATE)


def trip_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table after every sweep, as rows that say from which sweep to which a state held; stored."""
    inp = Inputs(spark, folder)
    sweeps = storage.materialize(sweep_order(inp.responses))
    versions = trip_versions(inp.trips_info, inp.scanned_changes.join(sweeps, "sweep_id"))
    return storage.store(assignment_intervals(versions, sweeps.count()), warehouse_root(spark), "trip_assignment_history")


def sweep_states(trips_info: DataFrame, changes: DataFrame, sweeps: DataFrame, route: str | None = "3"):
    """Trip table after the last sweep, plus per-sweep changed rows and rosters.

    Applying sweeps one after another (deactivate all, then upsert the
    sweep's changes) leaves, for every trip, the vehicle and time of its
    last change in sweep order and keeps route and canceled from the first;
    only trips changed in the last sweep stay active.  That closed form is
    computed in one pass instead of a loop over sweeps.  Without any sweep
    the table stays as it is.
    """
    c = changes.join(sweeps, "sweep_id")
    order = SWEEP_ORDER
    if not sweeps.take(1):
        return arr.upsert_trip_assignments(trips_info, c, order=order), c
    final = arr.upsert_trip_assignments(arr.deactivate_trips(trips_info), c, order=order)
    last_rank = sweeps.agg(F.max("sweep_rank").alias("r"))
    in_last = c.join(last_rank, c["sweep_rank"] == last_rank["r"], "left_semi").select("trip_id").distinct()
    final = final.join(in_last.withColumn("_last", F.lit(True)), "trip_id", "left").select(
        "trip_id", F.coalesce("_last", F.lit(False)).alias("active"), "canceled", "route",
        "vehicle_number", "vehicle_last_updated",
    )
    return final, c


def sweep_roster_members(trips_info: DataFrame, c: DataFrame, route: str | None = "3") -> DataFrame:
    """(sweep_rank, vehicle) for every vehicle on the route's roster after each sweep; rank 0 is before the first.

    After sweep k the active trips are exactly those changed in k; each
    keeps its first route, so the roster of k is the set of vehicles of
    trips changed in k whose first route matches.
    """
    o = F.struct("sweep_rank", "fetched_at", "response_id", "pos")
    first_route = (
        trips_info.select("trip_id", F.col("route").alias("r0"), F.lit(True).alias("_known"))
        .join(c.groupBy("trip_id").agg(F.min_by("route", o).alias("r1")), "trip_id", "full_outer")
        .select("trip_id", F.when(F.col("_known"), F.col("r0")).otherwise(F.col("r1")).alias("route0"))
    )
    last_in_sweep = c.groupBy("sweep_rank", "trip_id").agg(F.max_by("vehicle", o).alias("vehicle"))
    active = last_in_sweep.join(first_route, "trip_id")
    if route is not None:
        active = active.filter(F.col("route0") == F.lit(route))
    roster = active.select("sweep_rank", "vehicle").distinct()
    r0 = arr.active_vehicles_on_route(trips_info, route).select(F.lit(0).alias("sweep_rank"), F.col("vehicle_number").alias("vehicle"))
    return roster.unionByName(r0)


def per_sweep_rosters(trips_info: DataFrame, c: DataFrame, sweeps: DataFrame, route: str | None = "3",
                      rosters: DataFrame | None = None) -> DataFrame:
    """Per sweep: updates and the roster change against the previous sweep.

    ``rosters`` are the members from :func:`sweep_roster_members` (computed
    when not given); each sweep's roster is compared with the one before.
    """
    rosters = rosters if rosters is not None else sweep_roster_members(trips_info, c, route)
    cur = rosters.filter(F.col("sweep_rank") > 0).select("sweep_rank", F.col("vehicle").alias("v"), F.lit(True).alias("in_c"))
    prev = rosters.select((F.col("sweep_rank") + 1).alias("sweep_rank"), F.col("vehicle").alias("v"), F.lit(True).alias("in_p"))
    j = cur.join(prev, (cur["sweep_rank"] == prev["sweep_rank"]) & cur["v"].eqNullSafe(prev["v"]), "full_outer").select(
        F.coalesce(cur["sweep_rank"], prev["sweep_rank"]).alias("sweep_rank"), "in_c", "in_p"
    )
    counts = j.groupBy("sweep_rank").agg(
        F.count_if(F.col("in_c").isNotNull() & F.col("in_p").isNull()).alias("added"),
        F.count_if(F.col("in_c").isNull()).alias("removed"),
        F.count_if(F.col("in_c").isNotNull()).alias("total"),
    )
    updates = c.groupBy("sweep_rank").agg(F.count(F.lit(1)).alias("updates"))
    return (
        sweeps.join(updates, "sweep_rank", "left").join(counts, "sweep_rank", "left")
        .select(
            "sweep_id", "sweep_rank", F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        )
    )


def arrivals_sweep_load(spark: SparkSession, folder: str, route: str | None = "3") -> DataFrame:
    """The arrivals flow over all sweeps; stores the trip table and per-sweep results.

    Statuses and assignment changes are stored once and everything else is
    derived from them: the final trip table, the table after every sweep (as
    trip rows with the sweeps between which they hold, see
    :func:`trips_after_sweep`), the changes by the sweep's local date, the
    per-sweep roster counts, the update counts and the
    quarantine of unusable arrival responses.
    """
    inp = Inputs(spark, folder)
    root = warehouse_root(spark)
    arrivals = storage.store(inp.arrival_status, root, "arrivals_status")
    changes = storage.store(inp.changes("sweep"), root, "assignment_changes")
    sweeps = sweep_order(arrivals)
    final, c = sweep_states(inp.trips_info, changes, sweeps, route)
    members = sweep_roster_members(inp.trips_info, c, route)
    paths = storage.write_all({
        "log": lambda: storage.write_version(
            c.select("sweep_id", "trip_id", "vehicle", "route", "canceled", "fetched_at", "response_id", "pos",
                     local_date("started_at").alias("sweep_date")),
            root, "trip_assignment_log", partition_by=["sweep_date"]),
        "rosters": lambda: storage.write_version(per_sweep_rosters(inp.trips_info, c, sweeps, route, members), root,
                                                 "sweep_rosters"),
        "members": lambda: storage.write_version(
            members.join(sweeps, "sweep_rank", "left").select("sweep_id", "sweep_rank", "vehicle"), root, "sweep_roster_members"),
        "updates": lambda: storage.write_version(arr.sweep_update_counts(arrivals, changes), root, "sweep_update_counts"),
        "quarantine": lambda: storage.write_version(
            arrivals.filter(F.col("status").isin("error", "malformed", "no_body")), root, "arrivals_quarantine"),
        "trips_info": lambda: storage.write_version(final, root, "trips_info"),
        "versions": lambda: storage.write_version(trip_versions(inp.trips_info, c), root, "trip_versions"),
    })
    return spark.read.parquet(paths["trips_info"])


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle poll: attempts taken and accepted, rejected or exhausted."""
    inp = Inputs(spark, folder)
    return veh.poll_outcomes(inp.vehicle_docs)


def recent_reports(spark: SparkSession, folder: str, n: int = veh.HISTORY) -> DataFrame:
    """The last n timed reports of each vehicle, most recent first."""
    return veh.recent_reports(Inputs(spark, folder).scanned_latest, n)


def report_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's cadence after every report: largest gap among the last ten times."""
    return veh.report_cadence(Inputs(spark, folder).latest)


def report_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each vehicle's report gaps."""
    return veh.report_gap_quantiles(Inputs(spark, folder).latest)


def fresh_reports(spark: SparkSession, folder: str, cadence_s: int = veh.DEFAULT_CADENCE_S) -> DataFrame:
    """Reports not older than their vehicle's stored message plus cadence."""
    inp = Inputs(spark, folder)
    return veh.fresh_reports(inp.scanned_latest, inp.vehicle_info, cadence_s)


def vehicle_cadence_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Reports accepted by the per-vehicle cadence gate, with cadence and due time."""
    return Inputs(spark, folder).gate.drop("fetched_at")


def vehicles_due(spark: SparkSession, folder: str, as_of: str | dt.datetime = "2026-02-16T10:00:00Z") -> DataFrame:
    """Roster vehicles overdue at an instant: never accepted, or past their due time."""
    inp = Inputs(spark, folder)
    roster = arr.active_vehicles_on_route(inp.trips_info, None)
    return veh.vehicles_due(roster, inp.gate, instant(as_of))


def vehicle_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted positions per vehicle and local day, numbered in time order."""
    inp = Inputs(spark, folder)
    return veh.vehicle_tracks(inp.latest, inp.gate)


def daily_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day: vehicles reporting, reports, trips and mean adherence."""
    return veh.daily_fleet_summary(Inputs(spark, folder).latest)


def approx_daily_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of reporting vehicles per local day."""
    return veh.approx_daily_active_vehicles(Inputs(spark, folder).latest)


def upsert_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle table after every latest report is written (last write wins)."""
    inp = Inputs(spark, folder)
    return veh.upsert_vehicle_positions(inp.vehicle_info, inp.latest)


def vehicle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """History images of every write; appended to a history partitioned by log date."""
    inp = Inputs(spark, folder)
    audit = veh.vehicle_audit(inp.vehicle_info, inp.latest)
    return storage.store_run(audit.withColumn("log_date", local_date("log_time")), warehouse_root(spark),
                             "vehicle_info_audit", folder, ["log_date"]).drop("log_date")


def vehicle_state_from_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle table rebuilt from its history images and the prior state."""
    inp = Inputs(spark, folder)
    return veh.vehicle_state_from_audit(inp.vehicle_info, veh.vehicle_audit(inp.vehicle_info, inp.latest))


def fleet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vehicle table as it is."""
    return Inputs(spark, folder).vehicle_info.select(*veh.VEHICLE_COLUMNS)


def vehicle_tracking_load(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle flow in batch; stores the vehicle table, its history and poll outcomes.

    Every distinct response reduced to its status and typed latest report,
    and the gate's accepted set, are stored first (they cut the lineage of
    the XML parse, which runs once per body); the vehicle
    table, the history images, poll outcomes and the quarantine are then
    written side by side from them.
    """
    inp = Inputs(spark, folder)
    root = warehouse_root(spark)
    docs = storage.store(inp.vehicle_docs_plan(), root, "vehicle_responses")
    status = docs.select(*resp.ENVELOPE, "status", "children")
    reports = veh.reports_of_documents(docs)
    gate = storage.store(veh.vehicle_cadence_gate(reports), root, "vehicle_cadence")
    writes = reports.join(gate.select("response_id"), "response_id", "left_semi")
    audit = veh.vehicle_audit(inp.vehicle_info, writes)
    paths = storage.write_all({
        "audit": lambda: storage.store_run(audit.withColumn("log_date", local_date("log_time")), root,
                                           "tracked_vehicle_audit", folder, ["log_date"]),
        "polls": lambda: storage.write_version(veh.poll_outcomes(docs), root, "poll_outcomes"),
        "quarantine": lambda: storage.write_version(
            status.filter(F.col("status").isin("error", "malformed", "no_body")), root, "vehicle_quarantine"),
        "vehicle_info": lambda: storage.write_version(veh.upsert_vehicle_positions(inp.vehicle_info, writes), root,
                                                      "vehicle_info"),
    })
    return spark.read.parquet(paths["vehicle_info"])
