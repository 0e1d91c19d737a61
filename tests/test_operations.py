"""The nightly job: its tables equal those of the whole-span loads, and a day can be run again."""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_date
from headway.operators import arrivals as arr
from headway.operators import daily
from headway.operators import vehicles as veh
from headway.plans import fleet, operations
from headway.plans import responses as response_jobs
from headway.plans.inputs import Inputs
from headway.sources import responses as resp
from headway.sources.schemas import TABLE_SCHEMAS

import brute

SHIFT = dt.timedelta(hours=10)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def tables_of(spark, tables):
    return {
        "vehicle_info": rows(tables.current("vehicle_info")), "trips_info": rows(tables.current("trips_info")),
        "api_hits_count": rows(tables.current("api_hits_count")), "vehicle_history": rows(tables.rows("vehicle_history")),
        "gate_memory": [(v, list(t), c) for v, t, c in rows(tables.current("gate_memory"))],
    }


def test_equals_the_loads_over_the_whole_span(spark, folder):
    result = {r.date: tuple(r)[1:] for r in operations.daily_operations_load(spark, folder).collect()}
    root = storage.run_root(operations.warehouse_root(spark), "operations", folder)
    tables = operations.DailyTables(spark, root)
    assert rows(tables.current("vehicle_info").select(*veh.VEHICLE_COLUMNS)) == rows(fleet.vehicle_tracking_load(spark, folder).select(*veh.VEHICLE_COLUMNS))
    assert rows(tables.current("trips_info").select(*arr.TRIPS_INFO_COLUMNS)) == rows(fleet.arrivals_sweep_load(spark, folder))
    assert rows(tables.current("api_hits_count")) == rows(response_jobs.daily_api_hits(spark, folder))
    writes = Inputs(spark, folder).latest.join(Inputs(spark, folder).gate.select("response_id"), "response_id", "left_semi")
    audit = veh.vehicle_audit(Inputs(spark, folder).vehicle_info, writes)
    assert rows(tables.rows("vehicle_history")) == rows(audit)

    days = {(r["fetched_at"].astimezone(brute.UTC).replace(tzinfo=None) - SHIFT).date() for r in brute.responses(folder)}
    assert set(result) == days
    latest = brute.latest_reports(folder)
    accepted = [latest[i]["fetched_at"] for i in brute.cadence_gate(latest)]
    changed = [c["fetched_at"] for c in brute.change_rows(folder)]
    for day, (_, reports, _, changes) in result.items():
        assert reports == sum((t - SHIFT).date() == day for t in accepted)
        assert changes == sum((t - SHIFT).date() == day for t in changed)

    # Run a day in the middle again: no table changes.
    before, day = tables_of(spark, tables), sorted(days)[len(days) // 2]
    inp = Inputs(spark, folder)
    operations.run_days(spark, inp.responses.filter(local_date("fetched_at") == F.lit(day)), inp.vehicle_info, inp.trips_info, root)
    assert tables_of(spark, tables) == before


def test_a_sweep_and_a_cadence_go_on_over_midnight(spark, tmp_path):
    # Made-up answers around local midnight (10:00 UTC); two sweeps overlap there.
    def arrivals(i, sweep, at, *pairs):
        body = "".join(f"<arrival><id>1</id><trip>{t}</trip><route>3</route><vehicle>{v}</vehicle><canceled>0</canceled></arrival>" for t, v in pairs)
        return i, "arrivals", "1", sweep, None, 1, at, f"<stopTimes><stop>1</stop><timestamp>x</timestamp>{body}</stopTimes>"

    def vehicle(i, at, clock):
        body = f"<vehicle><number>7</number><trip>1</trip><last_message>{clock}</last_message></vehicle>"
        return i, "vehicle", "7", None, i, 1, at, f"<vehicles><timestamp>x</timestamp>{body}</vehicles>"

    at = lambda text: dt.datetime.fromisoformat(f"2026-02-0{text}")
    landed = [
        arrivals(1, 1, at("3 09:50:00"), (1, "A"), (2, "B"), (4, "K")), arrivals(2, 2, at("3 09:58:00"), (1, "C"), (3, "D")),
        arrivals(3, 1, at("3 10:01:00"), (1, "A"), (2, "E"), (3, "F"), (5, "G")), arrivals(4, 2, at("3 10:02:00"), (1, "C"), (2, "H")),
        arrivals(5, 2, at("4 10:30:00"), (1, "C"), (5, "I")),
        arrivals(11, None, at("3 09:00:00"), (1, "A")), arrivals(12, None, at("4 10:40:00"), (1, "A"), (2, "A")),
        vehicle(6, at("3 09:58:00"), "2/2/2026 11:58:00 PM"), vehicle(7, at("3 09:59:00"), "2/2/2026 11:59:00 PM"),
        vehicle(8, at("3 10:00:10"), "2/2/2026 11:59:50 PM"), vehicle(9, at("3 10:00:30"), "2/3/2026 12:00:20 AM"), vehicle(10, at("3 10:02:00"), "2/3/2026 12:02:00 AM"),
    ]
    responses = spark.createDataFrame(landed, "response_id long, kind string, request_key string, sweep_id long, poll_id long, attempt int, fetched_at timestamp, body string")
    trips_info = spark.createDataFrame([(4, True, False, "9", "Z", at("1 00:00:00")), (6, True, False, "3", "Y", None)],
                                       "trip_id long, active boolean, canceled boolean, route string, vehicle_number string, vehicle_last_updated timestamp")
    vehicle_info = spark.createDataFrame([], "number string, driver long, latitude double, longitude double, adherence double, last_message timestamp, updated_on timestamp, route string")
    tables = operations.run_days(spark, responses, vehicle_info, trips_info, str(tmp_path))
    assert len(storage.stored_days(spark, str(tmp_path), "trips_info")) == 3

    scan = resp.arrivals_xml_scan(responses)
    changes = arr.assignment_changes(scan)
    assert rows(tables.rows("assignment_changes")) == rows(changes)
    final, _ = fleet.sweep_states(trips_info, changes, fleet.sweep_order(responses))
    assert rows(tables.current("trips_info").select(*arr.TRIPS_INFO_COLUMNS)) == rows(final)
    latest = veh.latest_report(veh.valid_trip_reports(resp.vehicles_xml_scan(responses)))
    assert rows(tables.rows("accepted_reports")) == rows(veh.vehicle_cadence_gate(latest))


def test_vehicle_tables_are_made_from_the_stored_accepted_reports(spark, folder, tmp_path, monkeypatch):
    """The day's responses are searched for them once, not again for each table."""
    read = []
    for module, name in ((veh, "vehicle_audit"), (daily, "vehicles_after")):
        make = getattr(module, name)
        monkeypatch.setattr(module, name, lambda table, writes, make=make, **options: read.append(writes.inputFiles()) or make(table, writes, **options))
    inp = Inputs(spark, folder)
    tables = operations.run_days(spark, inp.responses, inp.vehicle_info, inp.trips_info, str(tmp_path))
    assert len(read) == 2 * len(tables.days) and any(read)
    assert all("/vehicle_writes/" in path for paths in read for path in paths)


def test_days_without_usable_responses_have_a_row(spark, tmp_path):
    # Made-up rows: a kind that no flow reads, and a body that is missing.
    at = dt.datetime(2026, 2, 3, 20)
    landed = [(1, "other", "1", None, None, 1, at, "x"), (1, "other", "1", None, None, 1, at, "x"), (2, "vehicle", "7", None, 2, 2, at + dt.timedelta(days=2), None)]
    spark.createDataFrame(landed, "response_id long, kind string, request_key string, sweep_id long, poll_id long, attempt int, fetched_at timestamp, body string").write.parquet(f"{tmp_path}/responses.parquet")
    for name in ("vehicle_info", "trips_info"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(operations.daily_operations_load(spark, str(tmp_path))) == [(dt.date(2026, 2, 3), 0, 0, 0, 0), (dt.date(2026, 2, 5), 0, 0, 0, 0)]


def test_tables_go_on_side_by_side_and_stop_after_a_gap():
    def fail():
        raise ValueError("disk full")

    written, next_day = [], threading.Event()
    with ThreadPoolExecutor(max_workers=4) as pool:
        steps = operations.Steps(pool)
        counter = steps.add("counter", lambda: next_day.wait(20))  # still at its first day while the trips are at their second
        first = steps.add("trips", lambda: written.append(1) or "first")
        second = steps.add("trips", lambda found: next_day.set() or written.append(found), first)
        assert counter.result() and second.result() is None and written == [1, "first"]

        steps.add("vehicles", fail)
        later = [steps.add("vehicles", lambda: written.append("vehicles")), steps.add("history", written.append, steps.last["vehicles"])]
        for step in later:
            with pytest.raises(ValueError, match="disk full"):
                step.result()
    assert written == [1, "first"]
