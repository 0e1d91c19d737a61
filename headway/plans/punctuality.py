"""Punctuality jobs: arrival history, headways, delays, delivered trips and detours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway import storage
from headway.operators import history as his
from headway.operators import passages, paths, service
from headway.operators import schedule as sch
from headway.plans.inputs import Inputs
from headway.session import warehouse_root

LISTINGS = "arrival_listings"


def _summaries(inp: Inputs) -> DataFrame:
    """Summaries of a folder's boards, stored by date under the folder's own run."""
    return storage.store_run(his.listing_summaries(inp.scanned_arrivals), warehouse_root(inp.spark), LISTINGS, inp.folder, ["arrival_date"])


def stop_arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival at a stop, from all boards of the folder; adds them to the stored history."""
    return his.arrival_history(_summaries(Inputs(spark, folder)))


def stored_arrival_history(spark: SparkSession) -> DataFrame | None:
    """The history over all folders loaded so far, each with its latest load; none before the first.

    Folders hold different responses: one that lies in two of them is counted in both.
    """
    summaries = storage.read_runs(spark, warehouse_root(spark), LISTINGS)
    return summaries if summaries is None else his.arrival_history(his.merge_summaries(summaries))


def route_headway(spark: SparkSession, folder: str) -> DataFrame:
    """Observed gaps between consecutive vehicles at terminal stops, per route and hour."""
    inp = Inputs(spark, folder)
    terminals = sch.terminal_stops(inp.current("trips"), inp.current("stop_times"))
    return his.route_headway(his.arrival_history(his.listing_summaries(inp.scanned_arrivals)), terminals)


def stop_dwell_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How far reported arrivals lie from the scheduled ones, per stop and hour."""
    inp = Inputs(spark, folder)
    calls = sch.trip_stop_times(inp.current("trips"), inp.current("stop_times"))
    return his.stop_delays(his.arrival_history(his.listing_summaries(inp.scanned_arrivals)), calls)


def service_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled trips seen, missed and run unscheduled, per service day and route."""
    inp = Inputs(spark, folder)
    spans = sch.trip_spans(inp.current("trips"), inp.current("stop_times")).select("trip_id", "first_departure_s")
    trips = storage.materialize(inp.current("trips").select("trip_id", "route_id", "service_id").join(spans, "trip_id"))
    days = storage.materialize(sch.service_days(inp.current("calendar"), inp.current("calendar_dates")))
    return service.service_delivery(trips, days, inp.latest)


def schedule_adherence_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of the adherence that vehicles report whose trips serve a stop."""
    inp = Inputs(spark, folder)
    return service.adherence_by_stop(inp.scanned_latest, sch.trip_stop_times(inp.current("trips"), inp.current("stop_times")))


def vehicle_path_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each vehicle report from the published path of its trip."""
    inp = Inputs(spark, folder)
    trips = inp.current("trips").filter("shape_id is not null").select("trip_id", "shape_id")
    reports = inp.scanned_latest.select("response_id", "vehicle", "trip_id", "last_message_at", "latitude", "longitude").join(trips, "trip_id")
    found = paths.path_deviation(reports, inp.current("shapes"))
    return found.select("response_id", "vehicle", "trip_id", "shape_id", "last_message_at", "distance_m")


def stop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """When each vehicle passed each stop of its trip, beside the scheduled time."""
    inp = Inputs(spark, folder)
    calls = inp.current("stop_times").select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")
    spans = sch.trip_spans(inp.current("trips"), calls).select("trip_id", "first_departure_s")
    trips = storage.materialize(inp.current("trips").select("trip_id", "shape_id").join(spans, "trip_id"))
    reports = inp.scanned_latest.select("response_id", "vehicle", "trip_id", "last_message_at", "latitude", "longitude")
    return passages.stop_passages(reports, trips, calls.drop("departure_time"), inp.current("stops"), inp.current("shapes"))


def arrival_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far announced arrival times lie from the true ones, by route and time ahead."""
    return his.forecast_accuracy(Inputs(spark, folder).scanned_arrivals)
