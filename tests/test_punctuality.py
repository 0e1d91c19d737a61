"""Arrival history, headways, delays, delivered trips, adherence and detours, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headway.operators import history as his
from headway.operators import passages, paths, service
from headway.operators import schedule as sch
from headway.plans import punctuality
from headway.plans.inputs import Inputs

import brute

SHIFT = dt.timedelta(hours=10)
DAY = 86_400


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    inp = Inputs(spark, folder)
    return {t: inp.current(t).collect() for t in ("trips", "stop_times", "stops", "shapes", "calendar", "calendar_dates")}


@pytest.fixture(scope="module")
def latest(folder):
    return brute.latest_reports(folder)


@pytest.fixture(scope="module")
def listings(folder):
    listings = defaultdict(list)
    for r in brute.responses(folder):
        got = brute.children(r["body"], "stopTimes", "arrival") if r["kind"] == "arrivals" else None
        if not got or got[0] != "read":
            continue
        stop = (brute.ET.fromstring(r["body"]).findtext("stop") or "").strip()
        for pos, k in enumerate(got[1], 1):
            at, trip = brute.arrival_time(k.get("date"), k.get("stopTime")), (k.get("trip") or "").strip()
            if at and stop and trip.isascii() and trip.isdigit():
                fetched = r["fetched_at"].astimezone(brute.UTC).replace(tzinfo=None)
                vehicle = None if k.get("vehicle") == "???" else brute.norm(k.get("vehicle"))
                row = (at, vehicle, brute.norm(k.get("route")), k.get("direction"), (k.get("canceled") or "").strip() == "1", fetched)
                listings[stop, int(trip), (at - SHIFT).date()].append(((fetched, r["response_id"], pos), row, k.get("estimated")))
    return listings


@pytest.fixture(scope="module")
def history(listings):
    by_order = lambda row: row[0]
    return {key: (*max(rows, key=by_order)[1], min(rows, key=by_order)[1][0], len(rows)) for key, rows in listings.items()}


def spread(values):
    return len(values), pytest.approx(sum(values) / len(values)), min(values), max(values)


def test_arrival_history(spark, folder, history):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in punctuality.stop_arrival_history(spark, folder).collect()}
    same = lambda row: tuple(v or None if i == 3 else v for i, v in enumerate(row))  # an empty direction may be read as none
    assert {k: same(v) for k, v in got.items()} == {k: same(v) for k, v in history.items()}


def test_history_goes_on(spark, folder):
    scan = Inputs(spark, folder).arrivals
    parts = [his.listing_summaries(scan.filter(F.col("response_id") % 2 == k)) for k in (0, 1)]
    merged = his.arrival_history(his.merge_summaries(parts[0].unionByName(parts[1])))
    assert sorted(merged.collect(), key=str) == sorted(his.arrival_history(his.listing_summaries(scan)).collect(), key=str)


def test_route_headway(spark, folder, tables, history):
    published = {t.trip_id for t in tables["trips"]}
    calls = defaultdict(list)
    for c in tables["stop_times"]:
        if c.trip_id in published:
            calls[c.trip_id].append((c.stop_sequence, c.stop_id))
    terminals = {s for rows in calls.values() for _, s in (min(rows), max(rows))}
    groups = defaultdict(list)
    for (stop, _, day), (at, vehicle, route, direction, canceled, *_) in history.items():
        if vehicle is not None and route is not None and not canceled and stop in terminals:
            groups[stop, route, direction, day].append(at)
    expected = defaultdict(list)
    for (_, route, _, _), times in groups.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            expected[route, (b - SHIFT).hour].append(int((b - a).total_seconds()))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in punctuality.route_headway(spark, folder).collect()}
    assert got == {k: spread(v) for k, v in expected.items()}


def test_forecast_accuracy(spark, folder, listings):
    expected = defaultdict(list)
    for rows in listings.values():
        *forecasts, (_, (true, vehicle, route, _, canceled, fetched), _) = sorted(rows, key=lambda row: row[0])
        if vehicle is None or canceled or true - fetched > dt.timedelta(minutes=20):
            continue
        for _, (at, *_, shown), estimated in forecasts:
            if shown <= true:
                lead = (true - shown) // dt.timedelta(minutes=20) * 20
                expected[route, (estimated or "").strip() or None, lead].append((at - true).total_seconds())
    got = {(r.route, r.estimated or None, r.lead_min): tuple(r)[3:] for r in punctuality.arrival_forecast_accuracy(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v)), pytest.approx(sum(map(abs, v)) / len(v))) for k, v in expected.items()}


def clock(text):
    parts = (text or "").split(":")
    if len(parts) == 3 and all(p.isascii() and p.isdigit() for p in parts) and len(parts[0]) < 3 and len(parts[1]) == len(parts[2]) == 2:
        h, m, s = map(int, parts)
        return h * 3600 + m * 60 + s if m < 60 and s < 60 else None
    return None


def test_stop_delays(spark, folder, tables, history):
    published = {t.trip_id for t in tables["trips"]}
    calls = defaultdict(set)
    for c in tables["stop_times"]:
        s = clock(c.arrival_time)
        if c.trip_id in published and s is not None and s < 30 * 3600:
            calls[c.trip_id, c.stop_id].add(s % DAY)
    expected = defaultdict(list)
    for (stop, trip, _), (at, vehicle, _, _, canceled, *_) in history.items():
        if vehicle is None or canceled or (trip, stop) not in calls:
            continue
        r = brute.secs(at - SHIFT)
        midnight = r - r % DAY
        instants = [midnight + k * DAY + s for s in calls[trip, stop] for k in (-1, 0, 1)]
        nearest = min(instants, key=lambda i: (abs(r - i), i))
        expected[stop, nearest % DAY // 3600].append(r - nearest)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in punctuality.stop_dwell_estimates(spark, folder).collect()}
    assert got == {k: spread(v) for k, v in expected.items()}


def test_delays_round_midnight_and_ties(spark):
    # Made-up arrivals: a minute past midnight for a call just before it, and one midway between two calls.
    at = lambda text: dt.datetime.fromisoformat(text) + SHIFT
    rows = [("s", 1, at("2026-02-03 00:01:00"), "v", False), ("s", 2, at("2026-02-03 10:00:00"), "v", False), ("s", 3, at("2026-02-03 12:00:00"), "v", False)]
    arrivals = spark.createDataFrame(rows, "stop string, trip_id long, arrival_at timestamp, vehicle string, canceled boolean")
    calls = [(1, "s", "23:59:00"), (2, "s", "9:00:00"), (2, "s", "11:00:00"), (3, "s", "24:00:00"), (3, "s", "12:00:00\n"), (3, "x", "12:00:00")]
    got = his.stop_delays(arrivals, spark.createDataFrame(calls, "trip_id long, stop_id string, arrival_time string")).collect()
    assert {(r.hour, r.arrivals, r.min_delay_s) for r in got} == {(23, 1, 120), (9, 1, 3600), (0, 1, DAY // 2)}


def test_service_delivery(spark, folder, tables, latest):
    first = {}
    for c in tables["stop_times"]:
        if c.trip_id not in first or c.stop_sequence < first[c.trip_id][0]:
            first[c.trip_id] = c.stop_sequence, clock(c.departure_time)
    trips = {t.trip_id: (t.route_id, t.service_id, first[t.trip_id][1]) for t in tables["trips"] if first.get(t.trip_id, (0, None))[1] is not None}
    days = defaultdict(set)
    for r in sch.service_days(Inputs(spark, folder).current("calendar"), Inputs(spark, folder).current("calendar_dates")).collect():
        days[r.date].add(r.service_id)
    seen = defaultdict(set)
    for r in latest.values():
        if r["last_message_at"] is not None and r["trip_id"] in trips:
            t = r["last_message_at"] - SHIFT
            starts = [(dt.datetime.combine(t.date() + dt.timedelta(days=k), dt.time()), k) for k in range(-3, 3)]
            start = min(starts, key=lambda s: (abs(t - s[0] - dt.timedelta(seconds=trips[r["trip_id"]][2])), s[0]))[0]
            seen[start.date()].add(r["trip_id"])
    expected = {}
    for day, reported in seen.items():
        scheduled = {t for t, (_, s, _) in trips.items() if s in days[day]}
        for route in {trips[t][0] for t in scheduled | reported}:
            on = lambda ids: sum(trips[t][0] == route for t in ids)
            expected[day, route] = on(scheduled), on(scheduled & reported), on(scheduled - reported), on(reported - scheduled)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in punctuality.service_delivery(spark, folder).collect()}
    assert got == expected


def test_trips_after_midnight_stay_with_their_day(spark):
    at = lambda text: dt.datetime.fromisoformat(text) + SHIFT
    rows = [(at("2026-02-03 00:40:00"), 24 * 3600 + 1800), (at("2026-02-03 12:00:00"), 0), (at("2026-02-03 12:00:01"), 0), (at("2026-02-02 23:59:00"), 60)]
    df = spark.createDataFrame(rows, "t timestamp, s long").select(service.service_date("t", "s").alias("d"))
    assert [r.d.day for r in df.collect()] == [2, 3, 4, 3]


def test_adherence_by_stop(spark, folder, tables, latest):
    published = {t.trip_id for t in tables["trips"]}
    stops = defaultdict(set)
    for c in tables["stop_times"]:
        if c.trip_id in published and c.stop_id is not None:
            stops[c.trip_id].add(c.stop_id)
    messages = set()
    for r in latest.values():
        try:
            messages.add((r["vehicle"], r["trip_id"], r["last_message_at"], float(r["child"].get("adherence"))))
        except (TypeError, ValueError):
            continue
    expected = defaultdict(list)
    for vehicle, trip, _, adherence in messages:
        for s in stops[trip]:
            expected[s].append((vehicle, adherence))
    got = {r.stop_id: tuple(r)[1:] for r in punctuality.schedule_adherence_by_stop(spark, folder).collect()}
    assert set(got) == set(expected)
    for s, rows in expected.items():
        values = [a for _, a in rows]
        mean = sum(values) / len(values)
        deviation = math.sqrt(sum((a - mean) ** 2 for a in values) / len(values))
        assert got[s] == (len(rows), len({v for v, _ in rows} - {None}), pytest.approx(mean), pytest.approx(deviation, abs=1e-12))


def nearest(lat, lng, points):
    """Metres to a chain of lines, each tried in turn."""
    east, north = paths.METRES_PER_DEGREE * math.cos(math.radians(lat)), paths.METRES_PER_DEGREE
    flat = [((x - lng) * east, (y - lat) * north) for y, x in points]
    best = min(math.hypot(*p) for p in flat)
    for (ax, ay), (bx, by) in zip(flat, flat[1:]):
        dx, dy = bx - ax, by - ay
        if dx or dy:
            k = max(0.0, min(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
            best = min(best, math.hypot(ax + k * dx, ay + k * dy))
    return best


def test_path_deviation(spark, folder, tables, latest):
    shapes = defaultdict(list)
    for p in sorted(tables["shapes"], key=lambda p: p.shape_pt_sequence):
        if p.shape_pt_lat is not None and p.shape_pt_lon is not None:
            shapes[p.shape_id].append((p.shape_pt_lat, p.shape_pt_lon))
    trips = {t.trip_id: t.shape_id for t in tables["trips"] if t.shape_id in shapes}
    expected = {}
    for i, r in latest.items():
        try:
            lat, lng = float(r["child"].get("latitude")), float(r["child"].get("longitude"))
        except (TypeError, ValueError):
            continue
        if r["trip_id"] in trips:
            expected[i] = nearest(lat, lng, shapes[trips[r["trip_id"]]])
    got = {r.response_id: r.distance_m for r in punctuality.vehicle_path_deviation(spark, folder).collect()}
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_long_lines_single_points_and_far_positions(spark):
    lines = {"long": [(21.3, -157.9), (21.9, -157.1), (21.9, -157.0)], "point": [(21.5, -157.5)], "back": [(21.3, -157.5), (21.31, -157.5), (21.3, -157.5)]}
    shapes = [(s, k, *p) for s, points in lines.items() for k, p in enumerate(points)] + [("none", 0, None, 1.0), ("long", 9, 21.0, None)]
    shapes = spark.createDataFrame(shapes, "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    rows = [(s, 21.3 + i * 0.013, -157.9 + j * 0.021) for s in lines for i in range(40) for j in range(40)]
    rows += [("long", 60.0, 10.0), ("none", 21.3, -157.9), ("long", None, 1.0), ("other", 21.3, -157.9)]
    positions = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, shape_id string, latitude double, longitude double")
    got = {r.id: r.distance_m for r in paths.path_deviation(positions, shapes).collect()}
    expected = {i: nearest(lat, lng, lines[s]) for i, (s, lat, lng) in enumerate(rows) if s in lines and lat is not None}
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_few_lines_of_a_path_are_in_question_for_a_far_position(spark):
    """However far away it is, most lines are told by their start alone, and the nearest always stays."""
    points = [(21.3 + k / 500, -157.9 + math.sin(k / 9) / 50) for k in range(200)]
    shapes = spark.createDataFrame([("s", k, *p) for k, p in enumerate(points)], "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    places = [(21.2 + i * 0.05, -158.5 + j * 0.17) for i in range(12) for j in range(9)]
    positions = spark.createDataFrame([(i, "s", *p) for i, p in enumerate(places)], "id int, shape_id string, latitude double, longitude double")
    east = F.cos(F.radians("latitude")) * paths.METRES_PER_DEGREE
    asked = paths.lines_in_question(F.col("path"), F.col("latitude"), F.col("longitude"), east)
    found = positions.join(paths.measured_paths(shapes), "shape_id").select("id", asked.alias("lines")).collect()
    assert sum(len(r.lines) for r in found) < len(places) * len(points) / 5
    for r in found:
        assert min(nearest(*places[r.id], [line[:2], line[2:4]]) for line in r.lines) == pytest.approx(nearest(*places[r.id], points), abs=1e-6)


def test_a_point_that_is_no_number_spoils_only_its_own_lines(spark):
    points = [(21.30, -157.9), (21.31, math.nan), (21.40, -157.9), (21.41, -157.9), (21.50, -157.9)]
    shapes = spark.createDataFrame([("s", k, *p) for k, p in enumerate(points)], "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    positions = spark.createDataFrame([(1, "s", 21.30, -157.8), (2, "s", 21.46, -157.8)], "id int, shape_id string, latitude double, longitude double")
    got = {r.id: r.distance_m for r in paths.path_deviation(positions, shapes).collect()}
    assert got == pytest.approx({1: nearest(21.30, -157.8, points[2:]), 2: nearest(21.46, -157.8, points[2:])})


def test_positions_are_never_grouped_or_sorted_with_the_lines_of_their_path(spark):
    """That would take a row per position and line, most of all for positions far from their path."""
    shapes = spark.createDataFrame([("s", k, 21.3 + k / 100, -157.9) for k in range(5)], "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    positions = spark.createDataFrame([(1, "s", 21.32, -157.9), (2, "s", 25.0, -150.0)], "id int, shape_id string, latitude double, longitude double")
    for found in (paths.path_deviation(positions, shapes), paths.path_progress(positions, paths.measured_paths(shapes))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.split("\n") if "Aggregate" in line and "latitude" in line]


def test_positions_are_dealt_out_by_path_once(spark):
    shapes = spark.createDataFrame([("s", k, 21.3 + k / 100, -157.9) for k in range(5)], "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    positions = spark.createDataFrame([(1, "s", 21.32, -157.9)], "id int, shape_id string, latitude double, longitude double")
    for found in (paths.path_deviation(positions, shapes), paths.path_progress(positions, paths.measured_paths(shapes))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Join") == 1 and "cell_lat" not in plan


def along(lat, lng, points):
    """Metres along a chain of lines to its place nearest to a position, the first of equally near ones."""
    north = paths.METRES_PER_DEGREE
    east = north * math.cos(math.radians(points[0][0]))
    places, start = [], 0.0
    for (ay, ax), (by, bx) in zip(points, points[1:] + points[-1:]):
        x, y, dx, dy = (ax - lng) * east, (ay - lat) * north, (bx - ax) * east, (by - ay) * north
        k = max(0.0, min(1.0, -(x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
        places.append((round(math.hypot(x + k * dx, y + k * dy), 6), round(start + k * math.hypot(dx, dy), 6)))
        start += math.hypot(dx, dy)
    return min(places)[1]


def passages_of(runs, calls):
    """Each run's reports (seconds, progress) walked through for every call (progress, ...)."""
    found = {}
    for run, reports in runs.items():
        for sequence, (progress, *rest) in calls[run[1]].items():
            k = next((k for k, (_, p) in enumerate(reports) if p >= progress), 0)
            if k:
                (s0, p0), (s1, p1) = reports[k - 1 : k + 1]
                found[*run, sequence] = *rest, pytest.approx(s0 + (progress - p0) / (p1 - p0) * (s1 - s0), abs=1e-3)
    return found


def test_stop_passages(spark, folder, tables, latest):
    shapes = defaultdict(list)
    for p in sorted(tables["shapes"], key=lambda p: p.shape_pt_sequence):
        if p.shape_pt_lat is not None and p.shape_pt_lon is not None:
            shapes[p.shape_id].append((p.shape_pt_lat, p.shape_pt_lon))
    first, calls = {}, defaultdict(dict)
    stops = {s.stop_id: (s.stop_lat, s.stop_lon) for s in tables["stops"] if s.stop_lat is not None and s.stop_lon is not None}
    path = {t.trip_id: shapes[t.shape_id] for t in tables["trips"] if t.shape_id in shapes}
    for c in tables["stop_times"]:
        if c.trip_id in path:
            first[c.trip_id] = min(first.get(c.trip_id, (math.inf,)), (c.stop_sequence, clock(c.departure_time)), key=lambda f: f[0])
            if c.stop_id in stops:
                calls[c.trip_id][c.stop_sequence] = along(*stops[c.stop_id], path[c.trip_id]), c.stop_id, clock(c.arrival_time)
    runs = defaultdict(list)
    for i, r in sorted(latest.items(), key=lambda r: (r[1]["last_message_at"] or dt.datetime.min, r[0])):
        try:
            lat, lng = float(r["child"].get("latitude")), float(r["child"].get("longitude"))
        except (TypeError, ValueError):
            continue
        start = first.get(r["trip_id"], (0, None))[1]
        if r["last_message_at"] is not None and r["vehicle"] is not None and start is not None:
            t = brute.secs(r["last_message_at"] - SHIFT)
            day = min((t // DAY + k for k in range(-3, 3)), key=lambda d: (abs(t - d * DAY - start), d))
            runs[r["vehicle"], r["trip_id"], dt.date(1970, 1, 1) + dt.timedelta(days=day)].append((t - day * DAY, along(lat, lng, path[r["trip_id"]])))
    expected = passages_of(runs, calls)
    rows = punctuality.stop_passages(spark, folder).collect()
    got = {tuple(r)[:4]: (r.stop_id, r.scheduled_s, r.passed_s) for r in rows}
    assert len(got) == len(rows) and got == expected


def test_passages_of_vehicles_that_turn_back_and_paths_that_return(spark):
    # Made-up trip to (21.40, -157.9) and back the same way, a call at the far end and one on the way.
    shapes = spark.createDataFrame([("p", 1, 21.30, -157.9), ("p", 2, 21.40, -157.9), ("p", 3, 21.30, -157.9)], "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    stops = spark.createDataFrame([("way", 21.35, -157.9), ("end", 21.40, -157.9), ("start", 21.30, -157.9), ("nowhere", None, -157.9)], "stop_id string, stop_lat double, stop_lon double")
    calls = spark.createDataFrame([(1, 1, "start", "8:00:00"), (1, 2, "way", "8:10:00"), (1, 3, "end", "bad"), (1, 4, "nowhere", None)], "trip_id long, stop_sequence int, stop_id string, arrival_time string")
    trips = spark.createDataFrame([(1, "p", 8 * 3600), (2, "p", None), (3, None, 0)], "trip_id long, shape_id string, first_departure_s int")
    at = lambda minute: dt.datetime(2026, 2, 3, 8, minute) + SHIFT
    # Forward, back, forward past the first stop from where it had turned back to; never at the far end.
    rows = [(1, "v", 1, at(0), 21.31, -157.9), (2, "v", 1, at(5), 21.34, -157.9), (3, "v", 1, at(10), 21.33, -157.9), (4, "v", 1, at(20), 21.37, -157.9)]
    rows += [(5, None, 1, at(0), 21.31, -157.9), (6, "v", 2, at(0), 21.31, -157.9), (7, "v", 3, at(0), 21.31, -157.9), (8, "v", 1, at(30), None, -157.9), (9, "w", 1, at(0), 21.39, -157.9)]
    reports = spark.createDataFrame(rows, "response_id long, vehicle string, trip_id long, last_message_at timestamp, latitude double, longitude double")
    got = passages.stop_passages(reports, trips, calls, stops, shapes).collect()
    assert [(r.vehicle, r.stop_id, r.scheduled_s) for r in got] == [("v", "way", 8 * 3600 + 600)]
    assert got[0].passed_s == pytest.approx(8 * 3600 + 900)


def test_advances_are_timed_after_the_runs_are_sorted(spark):
    """So that reports take no column with them that follows from their message time."""
    day, at = dt.date(2026, 2, 3), lambda hour, second: dt.datetime(2026, 2, 3, hour, 0, second, 900_000) + SHIFT
    rows = [(i, "v", 1, day, at(*when), metres) for i, (when, metres) in enumerate([((8, 0), 5.0), ((8, 10), 3.0), ((8, 20), 9.0), ((23, 30), 9.0)])]
    rows.append((9, "v", 1, day, at(23, 40) + dt.timedelta(hours=2), 12.0))
    reports = spark.createDataFrame(rows, "response_id long, vehicle string, trip_id long, service_date date, last_message_at timestamp, progress_m double")
    found = passages.advances(reports).select("reached_m", "from_m", "to_m", "from_s", "to_s").sort("to_m").collect()
    assert [tuple(r) for r in found] == [(5.0, 3.0, 9.0, 28_810, 28_820), (9.0, 9.0, 12.0, 82_830, 90_040)]


def test_passages_of_wandering_vehicles(spark):
    """Made-up vehicles drift along crooked paths, partly backwards and beside them."""
    rnd = random.Random(5)
    shapes, calls, stops, reports = {}, defaultdict(dict), {}, []
    for trip in range(12):
        points = [(21.3, -157.9)]
        for _ in range(12):
            points.append((round(points[-1][0] + rnd.uniform(-0.004, 0.01), 6), round(points[-1][1] + rnd.uniform(-0.004, 0.01), 6)))
        shapes[str(trip)] = points
        for k, (lat, lng) in enumerate(points[::2]):
            stops[f"{trip}-{k}"] = lat + rnd.uniform(-0.0005, 0.0005), lng
            calls[trip][k] = along(*stops[f"{trip}-{k}"], points), f"{trip}-{k}", 36_000 + 300 * k
        for vehicle in "ab":
            where = 0.0
            for minute in range(40):
                where = max(0.0, min(11.99, where + rnd.uniform(-0.4, 1.0)))
                (a, b), (c, d) = points[int(where)], points[int(where) + 1]
                place = a + (where % 1) * (c - a) + rnd.uniform(-0.001, 0.001), b + (where % 1) * (d - b)
                reports.append((len(reports), vehicle, trip, dt.datetime(2026, 2, 3, 10, minute) + SHIFT, *place))
    runs = defaultdict(list)
    for _, vehicle, trip, at, *place in reports:
        runs[vehicle, trip, dt.date(2026, 2, 3)].append(((at - SHIFT).hour * 3600 + at.minute * 60, along(*place, shapes[str(trip)])))
    expected = passages_of(runs, calls)
    got = passages.stop_passages(
        spark.createDataFrame(reports, "response_id long, vehicle string, trip_id long, last_message_at timestamp, latitude double, longitude double"),
        spark.createDataFrame([(t, str(t), 36_000) for t in calls], "trip_id long, shape_id string, first_departure_s int"),
        spark.createDataFrame([(t, k, c[1], f"{c[2] // 3600}:{c[2] // 60 % 60:02d}:00") for t in calls for k, c in calls[t].items()],
                              "trip_id long, stop_sequence int, stop_id string, arrival_time string"),
        spark.createDataFrame([(s, *p) for s, p in stops.items()], "stop_id string, stop_lat double, stop_lon double"),
        spark.createDataFrame([(s, k, *p) for s, points in shapes.items() for k, p in enumerate(points)],
                              "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double"),
    ).collect()
    assert {tuple(r)[:4]: (r.stop_id, r.scheduled_s, r.passed_s) for r in got} == expected
    assert len(got) == len(expected) > 80
