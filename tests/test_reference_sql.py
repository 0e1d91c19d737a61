"""Each query with reference SQL returns the same rows as DuckDB on sf0.01."""

from __future__ import annotations

import pytest

from headway.plans import feeds, fleet, responses, rider, schedule
from headway.plans.reference_sql import reference_sql

from compare import assert_same_rows

JOBS = {
    "terminal_stops": schedule.terminal_stops,
    "trip_endpoints": schedule.trip_endpoints,
    "terminal_patterns": schedule.terminal_patterns,
    "trip_stop_times": schedule.trip_stop_times,
    "stops_served": schedule.stops_served,
    "orphan_calls": schedule.orphan_calls,
    "trip_spans": schedule.trip_spans,
    "service_time": schedule.service_time,
    "day_code": schedule.day_code,
    "stops_in_box": schedule.stops_in_box,
    "pending_feeds": feeds.pending_feeds,
    "feed_apply_order": feeds.feed_apply_order,
    "daily_api_hits": responses.daily_api_hits,
    "quota_status": responses.quota_status,
    "local_date": responses.local_date,
    "search_box": rider.search_box,
    "nearby_stops": rider.nearby_stops,
    "deactivate_trips": fleet.deactivate_trips,
    "active_vehicles_on_route": fleet.active_vehicles_on_route,
    "fleet_snapshot": fleet.fleet_snapshot,
    "active_vehicles_by_schedule": schedule.active_vehicles_by_schedule,
    "feed_violations": feeds.feed_violations,
    "feed_load_report": feeds.feed_load_report,
    "mark_feeds_consumed": feeds.mark_feeds_consumed,
    "merge_feed_table": feeds.merge_feed_table,
    "feed_table_changes": feeds.feed_table_changes,
    "rebuild_schedule_tables": schedule.rebuild_schedule_tables,
}


def test_every_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = str(data_root / scale)
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql()[name])
