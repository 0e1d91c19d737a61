"""Rider jobs: search boxes, nearby stops, arrival boards and map framing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import arrivals as arr
from headway.operators import rider
from headway.operators import vehicles as veh
from headway.plans.inputs import Inputs, instant
from headway.sources import responses as resp


def search_box(spark: SparkSession, folder: str, offset: float = rider.DEFAULT_OFFSET) -> DataFrame:
    """Search box around each rider point (point plus and minus an offset)."""
    p = Inputs(spark, folder).rider_points
    return rider.search_box(p, offset).select("point_id", "north", "south", "east", "west")


def nearby_stops(spark: SparkSession, folder: str, offset: float = rider.DEFAULT_OFFSET) -> DataFrame:
    """Current stops strictly inside each rider point's search box."""
    inp = Inputs(spark, folder)
    return rider.nearby_stops(inp.rider_points, inp.current("stops"), offset)


def _board(inp: Inputs, keep_position: bool = False) -> DataFrame:
    latest = arr.latest_ok_responses(inp.arrival_status)
    newest = inp.arrival_docs.join(latest.select("response_id"), "response_id", "left_semi")
    return arr.arrival_board(latest, arr.arrival_rows(resp.explode_arrivals(newest)), keep_position)


def arrival_board(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals of each stop's latest usable answer, earliest first."""
    return _board(Inputs(spark, folder))


def arrival_labels(spark: SparkSession, folder: str, as_of: str | dt.datetime = "2026-02-16T10:00:00Z") -> DataFrame:
    """Local clock text and an unsigned wait in words for each board arrival."""
    return arr.arrival_labels(_board(Inputs(spark, folder)), instant(as_of))


def rider_arrival_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Boards of all stops near each rider point."""
    inp = Inputs(spark, folder)
    pairs = rider.nearby_stops(inp.rider_points, inp.current("stops"))
    return rider.rider_arrival_boards(pairs, _board(inp))


def trip_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Map framing per rider, nearby stop and arriving vehicle: centre and box."""
    inp = Inputs(spark, folder)
    pairs = rider.points_near_stops(inp.rider_points, inp.current("stops"), "point_id")
    return rider.trip_extent(pairs, _board(inp, keep_position=True))


def vehicle_nearby_stops(spark: SparkSession, folder: str, offset: float = rider.DEFAULT_OFFSET) -> DataFrame:
    """Current stops inside a small box around each vehicle's latest position."""
    inp = Inputs(spark, folder)
    positions = veh.upsert_vehicle_positions(inp.vehicle_info, inp.latest).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return rider.vehicle_nearby_stops(positions, inp.current("stops"), offset)


def rider_wait_times(spark: SparkSession, folder: str, offset: float = rider.DEFAULT_OFFSET) -> DataFrame:
    """What each rider could catch: the next arrival announced nearby when they searched, and the wait for it."""
    inp = Inputs(spark, folder)
    ok = inp.arrival_status.filter(F.col("status") == "ok")
    rows = arr.arrival_rows(resp.explode_arrivals(inp.arrival_docs), arr.canceled_flag("canceled").alias("canceled"))
    return rider.wait_times(inp.rider_points, inp.current("stops"), ok.withColumnRenamed("request_key", "stop_id"), rows, offset)
