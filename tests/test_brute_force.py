"""Response flows against plain-Python versions on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from headway.operators import arrivals as arr
from headway.operators import vehicles as veh
from headway.plans.inputs import Inputs

import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_latest_reports(spark, folder):
    expected = brute.latest_reports(folder)
    got = {r.response_id: r for r in Inputs(spark, folder).latest.collect()}
    assert set(got) == set(expected)
    for rid, e in expected.items():
        g = got[rid]
        assert (g.pos, g.vehicle, g.trip_id, g.last_message_at) == (e["pos"], e["vehicle"], e["trip_id"], e["last_message_at"])


def test_report_cadence(spark, folder):
    expected = brute.report_cadence(brute.latest_reports(folder))
    got = {r.response_id: r.cadence_s for r in veh.report_cadence(Inputs(spark, folder).latest).collect()}
    assert got == expected


def test_cadence_gate(spark, folder):
    expected = brute.cadence_gate(brute.latest_reports(folder))
    got = {r.response_id: r.cadence_s for r in veh.vehicle_cadence_gate(Inputs(spark, folder).latest).collect()}
    assert got == expected


@pytest.mark.parametrize("scope", ["sweep", "lifetime"])
def test_assignment_changes(spark, folder, scope):
    expected = brute.assignment_changes(folder, scope)
    got = {(r.response_id, r.pos) for r in arr.assignment_changes(Inputs(spark, folder).arrivals, scope).collect()}
    assert got == expected


def test_response_status(spark, folder):
    from headway.sources import responses as resp

    expected = brute.statuses(folder)
    got = {r.response_id: (r.status, r.children) for r in resp.response_status(Inputs(spark, folder).responses).collect()}
    assert got == expected


def test_poll_outcomes(spark, folder):
    inp = Inputs(spark, folder)
    expected = brute.poll_outcomes(folder)
    got = {r.poll_id: (r.vehicle, r.attempts, r.outcome) for r in veh.poll_outcomes(inp.vehicle_docs).collect()}
    assert got == expected


def test_arrival_board(spark, folder):
    inp = Inputs(spark, folder)
    board = arr.arrival_board(arr.latest_ok_responses(inp.arrival_status), arr.arrival_rows(inp.arrivals))
    got = {(r.stop, r.position): r.response_id for r in board.collect()}
    expected = brute.arrival_board(folder)
    assert got == {k: v[0] for k, v in expected.items()}


def test_recent_reports(spark, folder):
    expected = brute.recent_reports(brute.latest_reports(folder))
    got = {(r.vehicle, r.rank): r.response_id for r in veh.recent_reports(Inputs(spark, folder).latest).collect()}
    assert got == expected


def test_sweep_load_matches_sweep_by_sweep_simulation(spark, folder):
    from headway.plans import fleet

    state, counts = brute.sweep_simulation(folder)
    inp = Inputs(spark, folder)
    sweeps = fleet.sweep_order(inp.arrival_status)
    final, c = fleet.sweep_states(inp.trips_info, inp.changes("sweep"), sweeps)
    got = {r.trip_id: (r.active, r.canceled, r.route, r.vehicle_number, r.vehicle_last_updated) for r in final.collect()}
    want = {k: (v["active"], v["canceled"], v["route"], v["vehicle_number"], v["vehicle_last_updated"]) for k, v in state.items()}
    assert got == want
    rows = fleet.per_sweep_rosters(inp.trips_info, c, sweeps).collect()
    assert {r.sweep_id: (r.updates, r.added, r.removed, r.total) for r in rows} == counts


def test_upsert_trip_assignments(spark, folder):
    inp = Inputs(spark, folder)
    got = {r.trip_id: tuple(r)[1:] for r in arr.upsert_trip_assignments(inp.trips_info, inp.changes("sweep")).collect()}
    assert got == brute.upsert_trip_assignments(folder)


def test_touch_if_changed(spark, folder):
    inp = Inputs(spark, folder)
    got = {r.trip_id: tuple(r)[1:] for r in arr.touch_if_changed(
        inp.trips_info, arr.assigned_arrivals(inp.arrivals, with_canceled=True)).collect()}
    assert got == brute.touch_if_changed(folder)


def test_approximate_queries_within_tolerance(spark, folder):
    import math
    from collections import defaultdict

    inp = Inputs(spark, folder)
    gaps = defaultdict(list)
    for r in veh.report_gaps(inp.latest).collect():
        gaps[r.vehicle].append(r.gap)
    for r in veh.report_gap_quantiles(inp.latest).collect():
        g = sorted(gaps[r.vehicle])
        assert r.gaps == len(g)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target, tol = math.ceil(q * len(g)), max(1, 0.01 * len(g))
            assert min(abs(i + 1 - target) for i, x in enumerate(g) if x == v) <= tol
    exact = {r.date: r.vehicles for r in veh.daily_fleet_summary(inp.latest).collect()}
    est = {r.date: r.vehicles_est for r in veh.approx_daily_active_vehicles(inp.latest).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
