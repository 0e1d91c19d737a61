"""The live flows as a nightly job: each local day goes on from the tables that the last one stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import storage
from headway.functions.time import local_date
from headway.operators import daily, usage
from headway.operators import vehicles as veh
from headway.plans.inputs import Inputs
from headway.plans.responses import UNREADABLE
from headway.session import prepare, warehouse_root
from headway.sources import responses as resp

ASSIGNMENT_LEAVES = ("trip", "route", "vehicle", "canceled")  # what the trip table needs of an arrival


class DailyTables:
    """The stored tables of one network; every run writes its own day and never changes another."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.days: list[dt.date] = []  # those that the last run held responses of
        self._schemas: dict[str, StructType] = {}

    def _read(self, name: str, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(paths[-1]).schema
        return self.spark.read.schema(self._schemas[name]).parquet(*paths)

    def before(self, name: str, day: dt.date) -> DataFrame | None:
        """A table as the last run before a day left it."""
        return self._read(name, storage.stored_days(self.spark, self.root, name, before=day)[-1:])

    def rows(self, name: str, first: dt.date | None = None, before: dt.date | None = None) -> DataFrame | None:
        """What the runs of several days logged."""
        return self._read(name, storage.stored_days(self.spark, self.root, name, first, before))

    def current(self, name: str) -> DataFrame | None:
        """A table after the last run."""
        return self.before(name, dt.date.max)

    def write(self, name: str, day: dt.date, df: DataFrame) -> DataFrame:
        return storage.store_day(df, self.root, name, day)


class Steps:
    """Writes that run side by side, each once those that it needs are done.

    A step's name stands for the table it writes; a later step of that name waits for it, so a table's days are
    written in order.  Where a step fails, so do all that need it, and nothing is stored after a gap.
    """

    def __init__(self, pool: ThreadPoolExecutor):
        self.pool = pool
        self.last: dict[str, Future] = {}

    def add(self, name: str, write: Callable[..., object], *needs: Future | None) -> Future:
        """Run ``write`` with the results of ``needs``; None stands for no step."""
        before = self.last.get(name)

        def run() -> object:
            if before is not None:
                before.result()
            return write(*[need and need.result() for need in needs])

        self.last[name] = self.pool.submit(run)
        return self.last[name]


def run_day(tables: DailyTables, steps: Steps, day: dt.date, arrival_docs: DataFrame, vehicle_docs: DataFrame,
            vehicle_info: DataFrame, trips_info: DataFrame) -> None:
    """Add the steps that run the live flows over one day's parsed responses.

    The first run starts from ``vehicle_info`` and ``trips_info``, any other from the tables of the last day
    before it.  So a day can be run again without counting or logging anything twice; if its responses have
    changed since, the days after it must be run again too.
    """
    status = [*resp.ENVELOPE, "status"]
    envelopes = arrival_docs.select(*status).unionByName(vehicle_docs.select(*status))
    reports = veh.reports_of_documents(vehicle_docs)

    def sweeps() -> tuple:
        """The day's sweeps, the newest sweep so far, and the first date of those that were under way before."""
        before = tables.rows("sweeps", before=day)
        today = tables.write("sweeps", day, daily.sweep_starts(arrival_docs, before))
        return today, *daily.sweep_span(today, before, day)

    def changes(found: tuple) -> DataFrame:
        today, _, since = found
        earlier = tables.rows("assignment_changes", since, day) if since else None
        if earlier is not None:
            earlier = earlier.join(daily.under_way(today, day), F.col("sweep_id").eqNullSafe(F.col("_sweep")), "left_semi")
        return tables.write("assignment_changes", day, daily.day_changes(resp.explode_arrivals(arrival_docs), earlier))

    def trips(found: tuple, changed: DataFrame) -> None:
        today, newest, _ = found
        stored = tables.before("trips_info", day)
        tables.write("trips_info", day, daily.trips_after(daily.first_trips(trips_info) if stored is None else stored, changed, today, newest))

    def accepted(_) -> DataFrame:
        memory = tables.before("gate_memory", day)
        return tables.write("accepted_reports", day, veh.vehicle_cadence_gate(reports, target_rows=None, memory=memory))

    def vehicles() -> DataFrame:
        stored = tables.before("vehicle_info", day)
        return daily.first_vehicles(vehicle_info) if stored is None else stored

    def writes(gate: DataFrame) -> DataFrame:
        """The accepted reports in full, stored as they are few and read several times."""
        accepted = reports.join(gate.select("response_id"), "response_id", "left_semi")
        return tables.write("vehicle_writes", day, accepted.hint("rebalance"))  # else a small file for each part of the day's responses

    def counter() -> None:
        hits, stored = usage.daily_api_hits(envelopes), tables.before("api_hits_count", day)
        tables.write("api_hits_count", day, hits if stored is None else hits.unionByName(stored))

    found = steps.add("sweeps", sweeps)
    gate = steps.add("accepted_reports", accepted, steps.last.get("gate_memory"))
    steps.add("gate_memory", lambda g: tables.write("gate_memory", day, veh.gate_memory(g, tables.before("gate_memory", day))), gate)
    written = steps.add("vehicle_writes", writes, gate)
    changed = steps.add("assignment_changes", changes, found)
    # A day's images all have its date, which is what the folders of the history are named by.
    steps.add("vehicle_history", lambda w, _: tables.write("vehicle_history", day, veh.vehicle_audit(vehicles(), w, target_rows=None)),
              written, steps.last.get("vehicle_info"))
    steps.add("vehicle_info", lambda w: tables.write("vehicle_info", day, daily.vehicles_after(vehicles(), w)), written)
    steps.add("trips_info", trips, found, changed)
    steps.add("api_hits_count", counter)
    steps.add("quarantine", lambda: tables.write("quarantine", day, envelopes.filter(F.col("status").isin(*UNREADABLE))))


def run_days(spark: SparkSession, responses: DataFrame, vehicle_info: DataFrame, trips_info: DataFrame, root: str) -> DailyTables:
    """Run every local day that the responses hold, in date order.

    Bodies are parsed once, for the leaves that the flows read, and stored by date; each day's run then reads its own
    part.  A table's next day starts as soon as what it reads is stored, while other tables are still at the day before.
    """
    prepare(spark)
    tables = DailyTables(spark, root)
    date = local_date("fetched_at").alias("date")
    arrival_docs = resp.parse_arrivals(responses, ASSIGNMENT_LEAVES).dropDuplicates(["response_id"]).select("*", date)
    vehicle_docs = veh.vehicle_documents(resp.parse_vehicles(responses)).dropDuplicates(["response_id"]).select("*", date)
    with ThreadPoolExecutor(max_workers=16) as pool:
        parsed = [pool.submit(storage.store, docs, root, name, ["date"]) for name, docs in (("vehicle_responses", vehicle_docs), ("arrival_responses", arrival_docs))]
        tables.days = [row["date"] for row in responses.select(date).distinct().sort("date").collect()]  # one row a day
        vehicle_docs, arrival_docs = [p.result() for p in parsed]
        steps = Steps(pool)
        for day in tables.days:
            of_day = F.col("date") == F.lit(day)
            run_day(tables, steps, day, arrival_docs.filter(of_day).drop("date"), vehicle_docs.filter(of_day).drop("date"), vehicle_info, trips_info)
        for step in steps.last.values():
            step.result()
    return tables


def daily_operations_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a folder's responses day by day onto stored tables; return what each day added."""
    inp = Inputs(spark, folder)
    tables = run_days(spark, inp.responses, inp.vehicle_info, inp.trips_info, storage.run_root(warehouse_root(spark), "operations", folder))
    days = inp.spark.createDataFrame([(day,) for day in tables.days], "date date")
    for name, column, at in (
        ("accepted_reports", "accepted_reports", "fetched_at"), ("vehicle_history", "vehicle_images", "log_time"), ("assignment_changes", "assignment_changes", "fetched_at"),
    ):
        logged = tables.rows(name)
        if logged is not None:
            days = days.join(logged.groupBy(local_date(at).alias("date")).agg(F.count(F.lit(1)).alias(column)), "date", "left")
    counter = tables.current("api_hits_count")
    if counter is None:
        return days.select("date", *[F.lit(0).cast("bigint").alias(c) for c in ("hits", "accepted_reports", "vehicle_images", "assignment_changes")])
    return days.join(counter, "date", "left").fillna(0).select("date", "hits", "accepted_reports", "vehicle_images", "assignment_changes")
