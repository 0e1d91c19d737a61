"""Rider queries: stops in a box, stops near many points, boards and framing.

Boxes are in degrees, with strict inequalities on all four edges.  Matching
many points against many stops is a range join; it runs as an equi-join on
grid cells (cells as wide as a box), then the exact strict filter, so no
pair of point and stop is ever formed outside neighbouring cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators import ordered
from headway.operators._util import small_side

DEFAULT_OFFSET = 0.005
# Largest stop table, in rows, joined by broadcast; larger ones are shuffled.
STOP_BROADCAST_ROWS = 1_000_000


def stops_in_box(stops: DataFrame, south: float, north: float, west: float, east: float,
                 only_stop: str | None = None) -> DataFrame:
    """Stops strictly inside a box, optionally only one selected stop."""
    s = stops.filter(
        (F.col("stop_lat") > F.lit(south)) & (F.col("stop_lat") < F.lit(north))
        & (F.col("stop_lon") > F.lit(west)) & (F.col("stop_lon") < F.lit(east))
    )
    if only_stop is not None:
        s = s.filter(F.col("stop_id") == F.lit(only_stop))
    return s.select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lng"))


def search_box(points: DataFrame, offset: float = DEFAULT_OFFSET, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """North, south, east and west edges around each point."""
    o = F.lit(offset)
    return points.select(
        "*",
        (F.col(lat) + o).alias("north"), (F.col(lat) - o).alias("south"),
        (F.col(lng) + o).alias("east"), (F.col(lng) - o).alias("west"),
    )


def points_near_stops(points: DataFrame, stops: DataFrame, key: str, offset: float = DEFAULT_OFFSET,
                      lat: str = "lat", lng: str = "lng") -> DataFrame:
    """(key, stop_id, stop_lat, stop_lon, lat, lng) for stops strictly inside each point's box.

    Grid cells are ``2 * offset`` wide.  A stop sits in one cell; a box
    spans at most two cells per axis, so each point is exploded to the
    cells its box touches and joined on the cell.  The stop side is
    broadcast when its size allows, so the points (which crowd around the
    hub) are never shuffled.
    """
    w = 2.0 * offset
    b = search_box(points.filter(F.col(lat).isNotNull() & F.col(lng).isNotNull()), offset, lat, lng)
    cells = b.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("south") / w), F.floor(F.col("north") / w))).alias("cy"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("west") / w), F.floor(F.col("east") / w))).alias("cx"),
    )
    s = stops.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        "stop_id", "stop_lat", "stop_lon",
        F.floor(F.col("stop_lat") / w).alias("cy"), F.floor(F.col("stop_lon") / w).alias("cx"),
    )
    j = cells.join(small_side(s, STOP_BROADCAST_ROWS), ["cy", "cx"])
    inside = (
        (F.col("south") < F.col("stop_lat")) & (F.col("stop_lat") < F.col("north"))
        & (F.col("west") < F.col("stop_lon")) & (F.col("stop_lon") < F.col("east"))
    )
    return j.filter(inside).select(key, "stop_id", "stop_lat", "stop_lon", lat, lng)


def nearby_stops(points: DataFrame, stops: DataFrame, offset: float = DEFAULT_OFFSET) -> DataFrame:
    """(point_id, stop_id) for every stop inside each rider point's box."""
    return points_near_stops(points, stops, "point_id", offset).select("point_id", "stop_id")


def rider_arrival_boards(pairs: DataFrame, board: DataFrame) -> DataFrame:
    """Boards of the stops near each point."""
    b = board.select(F.col("stop").alias("stop_id"), "position", "arrival_at", "vehicle", "route_number", "route_name")
    return pairs.select("point_id", "stop_id").join(b, "stop_id").select(
        "point_id", "stop_id", "position", "arrival_at", "vehicle", "route_number", "route_name"
    )


def trip_extent(pairs: DataFrame, board: DataFrame, pad: float = DEFAULT_OFFSET) -> DataFrame:
    """Centre between rider and arriving vehicle; box around stop and vehicle.

    ``pairs`` carry point_id, stop_id, stop_lat, stop_lon, lat, lng;
    ``board`` carries the arrival's latitude and longitude.
    """
    b = board.filter(
        F.col("vehicle").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(F.col("stop").alias("stop_id"), "position", F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lng"))
    j = pairs.join(b, "stop_id")
    p = F.lit(pad)
    return j.select(
        "point_id", "stop_id", "position",
        ((F.col("lat") + F.col("v_lat")) / 2).alias("centre_lat"),
        ((F.col("lng") + F.col("v_lng")) / 2).alias("centre_lng"),
        (F.greatest("stop_lat", "v_lat") + p).alias("north"),
        (F.least("stop_lat", "v_lat") - p).alias("south"),
        (F.greatest("stop_lon", "v_lng") + p).alias("east"),
        (F.least("stop_lon", "v_lng") - p).alias("west"),
    )


def vehicle_nearby_stops(positions: DataFrame, stops: DataFrame, offset: float = DEFAULT_OFFSET) -> DataFrame:
    """(number, stop_id) for stops inside a box around each vehicle's position."""
    return points_near_stops(positions, stops, "number", offset, lat="latitude", lng="longitude").select(
        "number", "stop_id"
    )


def known_boards(searches: DataFrame, boards: DataFrame, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Searches (point_id, stop_id, requested_at) with the response_id of the stop's latest board at that moment, or null.

    ``boards`` are (stop_id, fetched_at, response_id).  Boards and searches of a stop are put in one order of time, where
    the latest board is the greatest so far; a crowded stop is cut into spans of time.
    """
    fetched = boards.select("stop_id", F.col("fetched_at").alias("at"), F.lit(False).alias("search"), F.struct("fetched_at", "response_id").alias("board"))
    asked = searches.select("stop_id", F.col("requested_at").alias("at"), F.lit(True).alias("search"), "point_id")
    both = ordered.running_max_before(fetched.unionByName(asked, allowMissingColumns=True), "stop_id", "at", ["at", "search"], "board", target_rows)
    return both.filter("search").select("point_id", "stop_id", F.col("at").alias("requested_at"), F.col("_max_before.response_id").alias("response_id"))


def wait_times(points: DataFrame, stops: DataFrame, boards: DataFrame, rows: DataFrame, offset: float = DEFAULT_OFFSET,
               target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """The next arrival that each search's nearby stops had announced by then, and the wait for it in seconds.

    ``rows`` are (response_id, pos, arrival_at, vehicle, route_number, canceled) of the boards.  One row per search,
    with nulls where nothing was announced; of arrivals at the same time the lowest stop and position count.
    """
    near = points_near_stops(points.withColumn("search", F.struct("point_id", "requested_at")), stops, "search", offset)
    known = known_boards(near.select("search.*", "stop_id"), boards, target_rows)
    coming = rows.filter(~F.col("canceled") & F.col("arrival_at").isNotNull()).groupBy("response_id").agg(
        F.collect_list(F.struct("arrival_at", "pos", "vehicle", "route_number")).alias("coming")
    )
    catchable = F.array_min(F.filter("coming", lambda a: a["arrival_at"] >= F.col("requested_at")))
    found = known.join(coming, "response_id", "left").withColumn("n", catchable)
    first = F.when(F.col("n").isNotNull(), F.struct("n.arrival_at", "stop_id", "n.pos", "n.vehicle", "n.route_number"))
    per_search = found.groupBy("point_id").agg(F.count(F.lit(1)).alias("stops"), F.count("response_id").alias("boards"), F.min(first).alias("next"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return points.select("point_id", "requested_at").join(per_search, "point_id", "left").select(
        "point_id", count("stops"), count("boards"), "next.stop_id", "next.arrival_at", "next.vehicle", "next.route_number",
        ((F.unix_micros("next.arrival_at") - F.unix_micros("requested_at")) / 1_000_000).alias("wait_s"),
    )
