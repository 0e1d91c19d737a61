"""Plan checks: no pair-forming joins, Python only where the work needs it."""

from __future__ import annotations

import pytest

from headway.plans import feeds, fleet, responses, rider, schedule

JOBS = {
    "terminal_stops": schedule.terminal_stops, "trip_endpoints": schedule.trip_endpoints,
    "terminal_patterns": schedule.terminal_patterns, "stops_served": schedule.stops_served,
    "orphan_calls": schedule.orphan_calls, "trip_spans": schedule.trip_spans,
    "active_vehicles_by_schedule": schedule.active_vehicles_by_schedule,
    "feed_violations": feeds.feed_violations, "feed_load_report": feeds.feed_load_report,
    "merge_feed_table": feeds.merge_feed_table, "feed_table_changes": feeds.feed_table_changes,
    "response_status": responses.response_status, "daily_api_hits": responses.daily_api_hits,
    "sweep_coverage": responses.sweep_coverage, "latest_report": responses.latest_report,
    "assignment_changes": fleet.assignment_changes, "upsert_trip_assignments": fleet.upsert_trip_assignments,
    "roster_diff": fleet.roster_diff, "sweep_update_counts": fleet.sweep_update_counts,
    "poll_outcomes": fleet.poll_outcomes, "report_cadence": fleet.report_cadence,
    "recent_reports": fleet.recent_reports, "vehicle_audit": fleet.vehicle_audit,
    "upsert_vehicle_positions": fleet.upsert_vehicle_positions, "vehicle_cadence_gate": fleet.vehicle_cadence_gate,
    "vehicles_due": fleet.vehicles_due, "nearby_stops": rider.nearby_stops, "arrival_board": rider.arrival_board,
    "rider_arrival_boards": rider.rider_arrival_boards, "trip_extent": rider.trip_extent,
}
# The cadence gate is recursive per vehicle and runs as a vectorized Python pass.
PYTHON_ALLOWED = {"vehicle_cadence_gate", "vehicles_due"}
PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    assert not any(p in plan for p in PAIRS), name
    if name not in PYTHON_ALLOWED:
        assert not any(p in plan for p in PYTHON), name


def test_nearby_stops_is_an_equi_join(spark, sf0001):
    plan = plan_text(rider.nearby_stops(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    from headway.operators import usage
    from headway.sources.tables import read_table

    plan = plan_text(usage.daily_api_hits(read_table(spark, sf0001, "responses")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "response_id" in plan and "body" not in schema


@pytest.mark.parametrize("job", [responses.sweep_coverage, responses.arrival_rows, fleet.assignment_changes, fleet.touch_if_changed])
def test_jobs_with_one_branch_store_nothing_between(spark, sf0001, job):
    """They read the table itself, and no arrays of arrivals are shuffled."""
    plan = plan_text(job(spark, sf0001))
    assert "Scan ExistingRDD" not in plan
    assert not any("arrival#" in line for line in plan.split("\n") if "Exchange" in line)


def test_a_status_is_worked_out_once(spark, sf0001):
    """However many columns depend on it: its patterns read the whole body."""
    from headway.operators import vehicles as veh
    from headway.sources import responses as resp
    from headway.sources.tables import read_table

    landed = read_table(spark, sf0001, "responses")
    for parsed in (resp.parse_arrivals(landed), veh.vehicle_documents(resp.parse_vehicles(landed))):
        assert plan_text(parsed).count("THEN no_body") == 1
