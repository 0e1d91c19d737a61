"""The dated timetable and the waits that riders faced, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from headway.operators import arrivals as arr
from headway.operators import rider as ops
from headway.operators import schedule as sch
from headway.plans import rider, schedule
from headway.plans.inputs import Inputs
from headway.sources import responses as resp

import brute
from test_punctuality import SHIFT, clock


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_stop_timetable(spark, folder):
    inp = Inputs(spark, folder)
    first, last = dt.date(2026, 2, 7), dt.date(2026, 2, 10)
    days = defaultdict(list)
    for r in sch.service_days(inp.current("calendar"), inp.current("calendar_dates")).collect():
        if first <= r.date <= last:
            days[r.service_id].append(r.date)
    numbers = {}
    for r in sorted(inp.current("routes").collect(), key=lambda r: r.route_id):
        if r.route_id.strip().isdigit():
            numbers.setdefault(int(r.route_id), r.route_short_name)
    trips = {t.trip_id: t for t in inp.current("trips").collect()}
    calls = defaultdict(list)
    for c in inp.current("stop_times").collect():
        calls[c.trip_id].append(c)
    expected = {}
    for trip_id, rows in calls.items():
        trip, end = trips.get(trip_id), max(c.stop_sequence for c in rows)
        for c in rows:
            s = clock(c.departure_time)
            if trip and c.stop_sequence != end and c.pickup_type != 1 and c.stop_id is not None and s is not None and s < 30 * 3600:
                headsign = trip.trip_headsign if c.stop_headsign is None else c.stop_headsign
                for d in days[trip.service_id]:
                    at = dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=s) + SHIFT
                    expected[d, trip_id, c.stop_sequence] = c.stop_id, at, numbers.get(trip.route_id), headsign
    got = schedule.stop_timetable(spark, folder, first, last).collect()
    assert expected and len(got) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


@pytest.mark.parametrize("target_rows", [None, 5])
def test_rider_wait_times(spark, folder, target_rows):
    """Also with each stop's time line cut into spans of a few rows."""
    inp = Inputs(spark, folder)
    naive = lambda t: t.astimezone(brute.UTC).replace(tzinfo=None)
    ok = {i for i, (status, _) in brute.statuses(folder).items() if status == "ok"}
    boards = defaultdict(list)
    for r in brute.responses(folder):
        if r["kind"] == "arrivals" and r["response_id"] in ok:
            boards[r["request_key"]].append((naive(r["fetched_at"]), r["response_id"], r["body"]))
    for rows in boards.values():
        rows.sort(key=lambda b: b[:2])
    stops = [(s.stop_id, s.stop_lat, s.stop_lon) for s in inp.current("stops").collect() if s.stop_lat is not None and s.stop_lon is not None]
    expected = {}
    for p in inp.rider_points.collect():
        near = [] if p.lat is None else [s for s, y, x in stops if p.lat - 0.005 < y < p.lat + 0.005 and p.lng - 0.005 < x < p.lng + 0.005]
        known, coming = 0, []
        for s in near:
            board = next((b for b in reversed(boards[s]) if b[0] <= p.requested_at), None)
            known += board is not None
            for pos, k in enumerate(brute.children(board[2], "stopTimes", "arrival")[1] if board else [], 1):
                at = brute.arrival_time(k.get("date"), k.get("stopTime"))
                if at and at >= p.requested_at and (k.get("canceled") or "").strip() != "1":
                    vehicle = None if k.get("vehicle") == "???" else brute.norm(k.get("vehicle"))
                    coming.append((at, s, pos, vehicle, brute.norm(k.get("route"))))
        at, stop, _, vehicle, route = min(coming, key=lambda c: c[:3]) if coming else [None] * 5
        expected[p.point_id] = len(near), known, stop, at, vehicle, route, at and (at - p.requested_at).total_seconds()
    if target_rows is None:
        got = rider.rider_wait_times(spark, folder)
    else:
        status = inp.arrival_status.filter("status = 'ok'").withColumnRenamed("request_key", "stop_id")
        rows = arr.arrival_rows(resp.explode_arrivals(inp.arrival_docs), arr.canceled_flag("canceled").alias("canceled"))
        got = ops.wait_times(inp.rider_points, inp.current("stops"), status, rows, target_rows=target_rows)
    assert any(known for _, known, *_ in expected.values())
    assert {r.point_id: tuple(r)[1:] for r in got.collect()} == expected
