"""Shared inputs of the jobs: tables of one folder and the common derivations."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.operators import arrivals as arr
from headway.operators import schedule as sch
from headway.operators import vehicles as veh
from headway.operators._util import small_side
from headway.session import prepare
from headway.sources import responses as resp
from headway.sources.schemas import SCHEDULE_TABLES
from headway.sources.tables import read_table


def instant(value: str | dt.datetime) -> Column:
    """A UTC instant literal from an aware datetime, a naive one (taken as UTC) or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(value).cast("timestamp")


class Inputs:
    """Lazily built DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder
        self._precedence: dict[bool | None, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("feed_registry")

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in SCHEDULE_TABLES}

    def precedence(self, consumed: bool | None = None) -> DataFrame:
        """Feed precedence, size-checked for broadcast once per input."""
        if consumed not in self._precedence:
            self._precedence[consumed] = small_side(sch.feed_precedence(self.registry, consumed))
        return self._precedence[consumed]

    def current(self, table: str, consumed: bool | None = None) -> DataFrame:
        """A schedule table in its current state over registered feeds."""
        return sch.current_table(self.staged[table], table, self.precedence(consumed), size_checked=True)

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("responses")

    def vehicle_docs_plan(self) -> DataFrame:
        """The (lazy) plan of :attr:`vehicle_docs`, for jobs that store it themselves."""
        return veh.vehicle_documents(resp.parse_vehicles(self.responses)).dropDuplicates(["response_id"])

    @cached_property
    def vehicle_docs(self) -> DataFrame:
        """One row per distinct vehicle response: envelope, status and latest report.

        Status and latest reports both come from this one parse of each body,
        materialized once so that every branch of a job reads the result.
        """
        return storage.materialize(self.vehicle_docs_plan())

    @cached_property
    def arrival_docs(self) -> DataFrame:
        """One row per distinct arrivals response: envelope, status, stop and parsed arrivals.

        Stored once, for jobs with several branches; jobs with one branch read
        :attr:`scanned_arrivals` or :attr:`scanned_arrival_status`.
        """
        return storage.materialize(resp.parse_arrivals(self.responses).dropDuplicates(["response_id"]))

    @cached_property
    def arrival_status(self) -> DataFrame:
        return self.arrival_docs.select(*resp.ENVELOPE, "status", "children")

    @cached_property
    def scanned_arrivals(self) -> DataFrame:
        """Like :attr:`arrivals`, computed in place: copies go after the parse, on the columns in use."""
        return resp.arrivals_xml_scan(self.responses)

    @cached_property
    def scanned_arrival_status(self) -> DataFrame:
        """Like :attr:`arrival_status`, computed in place on narrow rows."""
        return resp.parse_arrivals(self.responses).select(*resp.ENVELOPE, "status", "children").dropDuplicates(["response_id"])

    @cached_property
    def vehicle_status(self) -> DataFrame:
        return self.vehicle_docs.select(*resp.ENVELOPE, "status", "children")

    @cached_property
    def status(self) -> DataFrame:
        """Status of every distinct response (arrivals, vehicle and other kinds)."""
        other = resp.response_status(self.responses.filter(~F.col("kind").isin("arrivals", "vehicle") | F.col("kind").isNull()))
        return self.arrival_status.unionByName(self.vehicle_status).unionByName(other)

    @cached_property
    def arrivals(self) -> DataFrame:
        """One row per arrival of readable arrivals responses (copies already removed)."""
        return resp.explode_arrivals(self.arrival_docs)

    @cached_property
    def vehicles(self) -> DataFrame:
        return resp.vehicles_xml_scan(self.responses)

    @cached_property
    def latest(self) -> DataFrame:
        return veh.reports_of_documents(self.vehicle_docs)

    @cached_property
    def gate(self) -> DataFrame:
        return veh.vehicle_cadence_gate(self.latest)

    @cached_property
    def scanned_latest(self) -> DataFrame:
        """Like :attr:`latest`, computed in place for jobs with one branch."""
        return veh.reports_of_documents(self.vehicle_docs_plan())

    @cached_property
    def scanned_changes(self) -> DataFrame:
        """Assignment changes per sweep, computed in place."""
        return arr.assignment_changes(self.scanned_arrivals, "sweep")

    def changes(self, scope: str = "sweep") -> DataFrame:
        return arr.assignment_changes(self.arrivals, scope)

    @cached_property
    def trips_info(self) -> DataFrame:
        return self.table("trips_info")

    @cached_property
    def vehicle_info(self) -> DataFrame:
        return self.table("vehicle_info")

    @cached_property
    def rider_points(self) -> DataFrame:
        return self.table("rider_points")
