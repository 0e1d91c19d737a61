"""Response jobs: statuses, XML scans, typed fields, days and request counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_date as local_day
from headway.operators import arrivals as arr
from headway.operators import usage
from headway.operators import vehicles as veh
from headway.plans.inputs import Inputs
from headway.session import warehouse_root
from headway.sources import responses as resp

SPAN_FIRST_DAY = dt.date(2026, 2, 2)
SPAN_LAST_DAY = dt.date(2026, 3, 1)


def response_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status and child count of every distinct landed response."""
    inp = Inputs(spark, folder)
    return resp.response_status(inp.responses).select("response_id", "kind", "status", "children")


UNREADABLE = ("no_body", "malformed", "error")


def arrivals_xml_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival of readable arrivals responses; unreadable ones are stored with their status."""
    inp = Inputs(spark, folder)
    storage.write_version(inp.arrival_status.filter(F.col("status").isin(*UNREADABLE)), warehouse_root(spark),
                          "arrivals_quarantine")
    return inp.arrivals


def vehicles_xml_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report of readable vehicle responses; unreadable ones are stored with their status."""
    inp = Inputs(spark, folder)
    status = resp.response_status(inp.responses.filter(F.col("kind") == "vehicle"))
    storage.write_version(status.filter(F.col("status").isin(*UNREADABLE)), warehouse_root(spark), "vehicle_quarantine")
    return inp.vehicles


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable or repeated responses with their reason; stored apart from clean ones."""
    inp = Inputs(spark, folder)
    q = resp.response_quarantine(inp.responses, inp.status)
    return storage.store(q, warehouse_root(spark), "response_quarantine")


def local_date(spark: SparkSession, folder: str) -> DataFrame:
    """Local (UTC-10) and UTC day of every distinct response."""
    return usage.response_days(Inputs(spark, folder).responses)


def daily_api_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per local day, added to the stored daily counter.

    Counted requests are kept by day, each under the run of its folder.  The
    counter is recounted for the days this folder touches and stays as it was
    for the others, so a rerun or an overlap counts each response once.
    """
    root = warehouse_root(spark)
    requests = usage.requests(Inputs(spark, folder).responses).withColumn("date", local_day("fetched_at"))
    new = storage.store_run(requests.select("response_id", "date"), root, "counted_requests", folder)
    hits = new.groupBy("date").agg(F.count(F.lit(1)).alias("hits"))
    days = [r["date"] for r in hits.select("date").collect()]  # one row a day
    touched = F.coalesce(F.col("date").isin(days), F.lit(True))
    recount = storage.read_runs(spark, root, "counted_requests").filter(touched).dropDuplicates(["response_id"])
    counter = recount.groupBy("date").agg(F.count(F.lit(1)).alias("hits"))
    stored = storage.read_latest(spark, root, "api_hits_count")
    if stored is not None:
        counter = counter.unionByName(stored.filter(~touched))
    storage.write_version(counter, root, "api_hits_count")
    return hits


def quota_status(spark: SparkSession, folder: str, first_day: dt.date = SPAN_FIRST_DAY,
                 last_day: dt.date = SPAN_LAST_DAY, limit: int = usage.DAILY_LIMIT,
                 ratio: float = usage.PAUSE_RATIO) -> DataFrame:
    """Per local day of the span: request count and whether the pause threshold is reached."""
    inp = Inputs(spark, folder)
    q = usage.quota_status(usage.daily_api_hits(inp.responses), first_day, last_day, limit, ratio)
    return storage.store(q, warehouse_root(spark), "quota_status")


def sweep_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrivals sweep: start, stops asked and usable, empty or failed answers."""
    return arr.sweep_coverage(Inputs(spark, folder).scanned_arrival_status)


def report_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle report's local message time as a UTC instant."""
    return veh.report_times(Inputs(spark, folder).vehicles)


def arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival's date and clock texts as a UTC instant."""
    return arr.arrival_times(Inputs(spark, folder).scanned_arrivals)


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized route and vehicle texts and a boolean canceled flag per arrival."""
    return arr.normalize_fields(Inputs(spark, folder).scanned_arrivals)


def assigned_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals naming a real vehicle, with numeric trip and normalized ids."""
    return arr.assigned_arrivals(Inputs(spark, folder).scanned_arrivals)


def arrival_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rider view of every parsed arrival: stop, vehicle, instant, route, position."""
    return arr.arrival_rows(Inputs(spark, folder).scanned_arrivals)


def valid_trip_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vehicle reports whose trip is a number."""
    return veh.valid_trip_reports(Inputs(spark, folder).vehicles)


def latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each vehicle response, its valid report with the latest message time."""
    return Inputs(spark, folder).scanned_latest
