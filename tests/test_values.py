"""Values of fleet, rider and feed jobs against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from headway.operators.schedule import WEEKDAYS, current_table, feed_precedence, service_days
from headway.plans import feeds, fleet, rider, schedule
from headway.plans import responses as response_jobs
from headway.plans.inputs import Inputs
from headway.sources.schemas import SCHEDULE_COLUMNS, SCHEDULE_KEYS, SCHEDULE_TABLES

import brute

LOCAL_SHIFT = dt.timedelta(hours=10)
OFFSET = 0.005


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def latest(folder):
    return brute.latest_reports(folder)


@pytest.fixture(scope="module")
def stops(spark, folder):
    rows = Inputs(spark, folder).current("stops").collect()
    return [(r.stop_id, r.stop_lat, r.stop_lon) for r in rows if r.stop_lat is not None and r.stop_lon is not None]


def near(lat, lng, stops):
    return [s for s in stops if lat - OFFSET < s[1] < lat + OFFSET and lng - OFFSET < s[2] < lng + OFFSET]


def rider_pairs(folder, stops):
    for p in pq.read_table(f"{folder}/rider_points.parquet").to_pylist():
        if p["lat"] is not None and p["lng"] is not None:
            for s in near(p["lat"], p["lng"], stops):
                yield p, s


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_daily_fleet_summary(spark, folder, latest):
    days = defaultdict(list)
    for r in latest.values():
        days[(r["fetched_at"] - LOCAL_SHIFT).date()].append(r)
    got = {r.date: r for r in fleet.daily_fleet_summary(spark, folder).collect()}
    assert set(got) == set(days)
    for day, rows in days.items():
        adherence = [a for r in rows if (a := number(r["child"].get("adherence"))) is not None]
        assert got[day].vehicles == len({r["vehicle"] for r in rows} - {None})
        assert (got[day].reports, got[day].trips) == (len(rows), len({r["trip_id"] for r in rows}))
        assert got[day].mean_adherence == (pytest.approx(sum(adherence) / len(adherence)) if adherence else None)


def test_vehicle_tracks(spark, folder, latest):
    days = defaultdict(list)
    for i in brute.cadence_gate(latest):
        r = latest[i]
        days[r["vehicle"], (r["last_message_at"] - LOCAL_SHIFT).date()].append((r["last_message_at"], i))
    expected = {(*key, seq, i) for key, rows in days.items() for seq, (_, i) in enumerate(sorted(rows), 1)}
    got = fleet.vehicle_tracks(spark, folder).collect()
    assert {(r.vehicle, r.local_date, r.seq, r.response_id) for r in got} == expected and len(got) == len(expected)
    assert all((r.latitude, r.longitude) == tuple(number(latest[r.response_id]["child"].get(k)) for k in ("latitude", "longitude")) for r in got)


def test_vehicle_tracking_load(spark, folder, latest):
    expected = {}
    for v in pq.read_table(f"{folder}/vehicle_info.parquet").to_pylist():
        naive = [t and t.astimezone(dt.timezone.utc).replace(tzinfo=None) for t in (v["last_message"], v["updated_on"])]
        expected[brute.norm(v["number"])] = tuple(naive)
    for r in sorted((latest[i] for i in brute.cadence_gate(latest)), key=lambda r: (r["fetched_at"], r["response_id"])):
        expected[r["vehicle"]] = r["last_message_at"], r["fetched_at"]
    got = {r.number: (r.last_message, r.updated_on) for r in fleet.vehicle_tracking_load(spark, folder).collect()}
    assert got == expected


def test_sweep_coverage(spark, folder):
    status = brute.statuses(folder)
    sweeps = defaultdict(list)
    for r in brute.responses(folder):
        if r["kind"] == "arrivals":
            sweeps[r["sweep_id"]].append(r)
    got = {r.sweep_id: tuple(r)[1:] for r in response_jobs.sweep_coverage(spark, folder).collect()}
    assert set(got) == set(sweeps)
    for sweep, rows in sweeps.items():
        kinds = Counter(status[r["response_id"]][0] for r in rows)
        start = min(r["fetched_at"] for r in rows).astimezone(dt.timezone.utc).replace(tzinfo=None)
        failed = kinds["error"] + kinds["malformed"] + kinds["no_body"]
        assert got[sweep] == (start, len({r["request_key"] for r in rows}), kinds["ok"], kinds["empty"], failed)


def test_sweep_update_counts(spark, folder):
    writes = Counter(c["order"][1] for c in brute.change_rows(folder))
    expected = Counter()
    for r in brute.responses(folder):
        if r["kind"] == "arrivals":
            for key in (("stop", r["sweep_id"], r["request_key"]), ("sweep", r["sweep_id"], None), ("all", None, None)):
                expected[key] += writes[r["response_id"]]
    got = fleet.sweep_update_counts(spark, folder).collect()
    assert {(r.level, r.sweep_id, r.stop_id): r.updates for r in got} == dict(expected) and len(got) == len(expected)


def test_vehicle_nearby_stops(spark, folder, stops):
    positions = fleet.upsert_vehicle_positions(spark, folder).collect()
    expected = Counter((v.number, s[0]) for v in positions if None not in (v.latitude, v.longitude) for s in near(v.latitude, v.longitude, stops))
    assert Counter(tuple(r) for r in rider.vehicle_nearby_stops(spark, folder).collect()) == expected


def board_arrivals(folder):
    """stop -> [(position, arrival element)] of each stop's latest usable answer."""
    bodies = {r["response_id"]: r["body"] for r in brute.responses(folder)}
    out = defaultdict(list)
    for (stop, position), (response_id, pos) in brute.arrival_board(folder).items():
        out[stop].append((position, brute.children(bodies[response_id], "stopTimes", "arrival")[1][pos - 1]))
    return out


def test_rider_arrival_boards(spark, folder, stops):
    board = board_arrivals(folder)
    expected = Counter(
        (p["point_id"], s[0], position, brute.arrival_time(a.get("date"), a.get("stopTime")))
        for p, s in rider_pairs(folder, stops) for position, a in board.get(s[0], [])
    )
    got = rider.rider_arrival_boards(spark, folder).collect()
    assert Counter((r.point_id, r.stop_id, r.position, r.arrival_at) for r in got) == expected


def test_trip_extent(spark, folder, stops):
    board, expected = board_arrivals(folder), {}
    for p, (stop, lat, lng) in rider_pairs(folder, stops):
        for position, a in board.get(stop, []):
            v_lat, v_lng = number(a.get("latitude")), number(a.get("longitude"))
            if a.get("vehicle") == "???" or brute.norm(a.get("vehicle")) is None or None in (v_lat, v_lng):
                continue
            expected[p["point_id"], stop, position] = (
                (p["lat"] + v_lat) / 2, (p["lng"] + v_lng) / 2,
                max(lat, v_lat) + OFFSET, min(lat, v_lat) - OFFSET, max(lng, v_lng) + OFFSET, min(lng, v_lng) - OFFSET,
            )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rider.trip_extent(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_register_feeds(spark, folder):
    registry = pq.read_table(f"{folder}/feed_registry.parquet").to_pylist()
    known = {(r["version"], r["date"]) for r in registry}
    links = defaultdict(set)
    for r in registry:
        links[r["version"], r["date"] + dt.timedelta(days=7)].add(r["link"])
    got = feeds.register_feeds(spark, folder).collect()
    assert Counter((r.version, r.date) for r in got) == Counter(links.keys() - known)
    assert all(r.link in links[r.version, r.date] and r.consumed is False for r in got)
    ids = [r.feed_id for r in got]
    assert len(set(ids)) == len(ids) and not set(ids) & {r["feed_id"] for r in registry}


def test_feed_snapshot(spark, folder):
    inp = Inputs(spark, folder)
    names = ("routes", "calendar", "calendar_dates", "stops", "trips", "stop_times", "shapes")
    got = {tuple(r) for r in feeds.feed_snapshot(spark, folder, "2026-02-10T05:06:07Z").collect()}
    assert got == {(t, f"{t}_20260209190607", inp.current(t).count()) for t in names}


def as_date(n):
    try:
        return dt.datetime.strptime(str(n), "%Y%m%d").date()
    except ValueError:
        return None


def test_service_days(spark, folder):
    inp, expected = Inputs(spark, folder), {}
    for r in inp.current("calendar").collect():
        start, end = as_date(r.start_date), as_date(r.end_date)
        week = (r.monday, r.tuesday, r.wednesday, r.thursday, r.friday, r.saturday, r.sunday)
        while start and end and start <= end:
            if week[start.weekday()] == 1:
                expected[r.service_id, start] = False
            start += dt.timedelta(days=1)
    for r in inp.current("calendar_dates").collect():
        key = r.service_id, as_date(r.date)
        if r.exception_type == 2:
            expected.pop(key, None)
        elif r.exception_type == 1 and key[1]:
            expected.setdefault(key, True)
    got = schedule.service_days(spark, folder).collect()
    assert {(r.service_id, r.date): r.added for r in got} == expected and len(got) == len(expected)


def test_service_days_of_odd_rows(spark):
    names = "service_id long, start_date int, end_date int, " + ", ".join(f"{d} int" for d in WEEKDAYS)
    calendar = spark.createDataFrame([(1, 20260202, 20260208, 1, None, 0, 2, 1, 0, 0), (2, 20260231, 20260305, *[1] * 7), (3, None, 20260305, *[1] * 7)], names)
    changes = [(1, 20260202, 2), (1, 20260206, 1), (1, 20260207, 1), (1, 20260231, 1), (4, 20260101, 1), (4, 20260102, None)]
    got = service_days(calendar, spark.createDataFrame(changes, "service_id long, date int, exception_type int")).collect()
    assert {(r.service_id, str(r.date), r.added) for r in got} == {(1, "2026-02-06", False), (1, "2026-02-07", True), (4, "2026-01-01", True)}


def test_feed_diff_summary(spark, folder):
    inp = Inputs(spark, folder)
    pending = {r.feed_id for r in inp.registry.collect() if r.consumed is False}
    consumed = feed_precedence(inp.registry, consumed=True)
    expected = {}
    for table in SCHEDULE_TABLES:
        names, keys = SCHEDULE_COLUMNS[table].names, SCHEDULE_KEYS[table]
        loaded = {tuple(r[k] for k in keys): tuple(r[c] for c in names) for r in current_table(inp.staged[table], table, consumed).collect()}
        found = defaultdict(set)
        for r in inp.staged[table].collect():
            if r.feed_id in pending:
                expected.setdefault((r.feed_id, table), Counter())
                found[r.feed_id, tuple(r[k] for k in keys)].add(tuple(r[c] for c in names))
        for (feed, key), rows in found.items():
            if None not in key:
                kind = "conflicting" if len(rows) > 1 else "added" if key not in loaded else "unchanged" if rows == {loaded[key]} else "changed"
                expected[feed, table][kind] += 1
    got = {(r.feed_id, r.table_name): tuple(r)[2:] for r in feeds.feed_diff_summary(spark, folder).collect()}
    assert got == {k: tuple(n[c] for c in ("added", "changed", "unchanged", "conflicting")) for k, n in expected.items()}
