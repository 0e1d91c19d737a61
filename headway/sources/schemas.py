"""Declared schemas of every stored and staged table.

Schedule tables are staged with a leading ``feed_id`` column naming the feed
the row came from; the remaining columns follow the GTFS member order, which
matters because CSV records bind by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT, BIN = T.TimestampType(), T.DateType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of each schedule table in member (CSV) order, without feed_id.
SCHEDULE_COLUMNS: dict[str, T.StructType] = {
    "routes": _struct(
        ("route_id", S), ("route_short_name", S), ("route_long_name", S), ("route_desc", S),
        ("route_type", I), ("agency_id", S), ("route_color", S), ("route_text_color", S),
    ),
    "calendar": _struct(
        ("service_id", L), ("monday", I), ("tuesday", I), ("wednesday", I), ("thursday", I),
        ("friday", I), ("saturday", I), ("sunday", I), ("start_date", I), ("end_date", I),
        ("events_and_status", S), ("operating_days", S), ("duty", S),
    ),
    "calendar_dates": _struct(("service_id", L), ("date", I), ("exception_type", I)),
    "stops": _struct(
        ("stop_id", S), ("stop_code", L), ("stop_name", S), ("stop_desc", S), ("stop_lat", D),
        ("stop_lon", D), ("zone_id", L), ("stop_url", S), ("location_type", I),
        ("parent_station", L), ("stop_serial_number", L),
    ),
    "trips": _struct(
        ("route_id", L), ("service_id", L), ("trip_id", L), ("trip_headsign", S),
        ("direction_id", I), ("block_id", L), ("shape_id", S), ("trip_headsign_short", S),
        ("apc_trip_id", L), ("display_code", S), ("trip_serial_number", L), ("block", S),
    ),
    "stop_times": _struct(
        ("trip_id", L), ("arrival_time", S), ("departure_time", S), ("stop_id", S),
        ("stop_sequence", I), ("stop_headsign", S), ("pickup_type", I), ("drop_off_type", I),
        ("shape_dist_traveled", D), ("timepoint", I), ("stop_code", L),
    ),
    "shapes": _struct(("shape_id", S), ("shape_pt_lat", D), ("shape_pt_lon", D), ("shape_pt_sequence", I)),
}

SCHEDULE_TABLES: tuple[str, ...] = (
    "routes", "calendar", "calendar_dates", "stops", "trips", "stop_times", "shapes",
)

# Primary key of each schedule table.
SCHEDULE_KEYS: dict[str, tuple[str, ...]] = {
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date"),
    "stop_times": ("trip_id", "stop_sequence"),
    "trips": ("trip_id",),
    "routes": ("route_id",),
    "shapes": ("shape_id", "shape_pt_sequence"),
    "stops": ("stop_id",),
}

# Declared text lengths (varchar limits) of schedule columns, in code points.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "calendar": {"events_and_status": 20, "operating_days": 20, "duty": 20},
    "stop_times": {"arrival_time": 8, "departure_time": 8, "stop_id": 10},
    "trips": {"trip_headsign": 40, "shape_id": 25, "trip_headsign_short": 33, "display_code": 8, "block": 7},
    "routes": {
        "route_id": 9, "route_short_name": 3, "route_long_name": 47,
        "agency_id": 255, "route_color": 255, "route_text_color": 255,
    },
    "stops": {"stop_id": 10, "stop_name": 50, "stop_url": 41},
    "shapes": {"shape_id": 25},
    "calendar_dates": {},
}


def staged_schema(table: str) -> T.StructType:
    """Schema of a staged schedule table: ``feed_id`` then the member columns."""
    return T.StructType([T.StructField("feed_id", L, True)] + list(SCHEDULE_COLUMNS[table].fields))


FEED_REGISTRY = _struct(
    ("feed_id", L), ("version", S), ("date", DT), ("link", S), ("file", BIN), ("consumed", B),
)

RESPONSES = _struct(
    ("response_id", L), ("kind", S), ("request_key", S), ("sweep_id", L), ("poll_id", L),
    ("attempt", I), ("fetched_at", TS), ("body", S),
)

RIDER_POINTS = _struct(("point_id", L), ("lat", D), ("lng", D), ("requested_at", TS))

VEHICLE_INFO = _struct(
    ("number", S), ("driver", L), ("latitude", D), ("longitude", D), ("adherence", D),
    ("last_message", TS), ("route", S), ("updated_on", TS),
)

TRIPS_INFO = _struct(
    ("trip_id", L), ("active", B), ("canceled", B), ("route", S), ("vehicle_number", S),
    ("vehicle_last_updated", TS),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_registry": FEED_REGISTRY,
    "responses": RESPONSES,
    "rider_points": RIDER_POINTS,
    "vehicle_info": VEHICLE_INFO,
    "trips_info": TRIPS_INFO,
    **{t: staged_schema(t) for t in SCHEDULE_TABLES},
}

# Leaves of one <arrival> child of an arrivals response, in document order.
ARRIVAL_LEAVES: tuple[str, ...] = (
    "id", "trip", "route", "headsign", "vehicle", "direction", "stopTime", "date",
    "estimated", "longitude", "latitude", "shape", "canceled",
)

# Leaves of one <vehicle> child of a vehicle response.
VEHICLE_LEAVES: tuple[str, ...] = (
    "number", "trip", "driver", "latitude", "longitude", "adherence", "last_message",
    "route_short_name", "headsign",
)
