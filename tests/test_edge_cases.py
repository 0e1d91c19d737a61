"""Worked edge cases on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from headway.functions import time as tf
from headway.functions.ids import normalize_id
from headway.operators import arrivals as arr
from headway.operators import feeds as fd
from headway.operators import rider
from headway.operators import schedule as sch
from headway.operators import usage
from headway.operators import vehicles as veh
from headway.session import prepare
from headway.sources import responses as resp
from headway.sources.schemas import SCHEDULE_COLUMNS, staged_schema

UTC = dt.timezone.utc


def ts(h, m=0, s=0, day=15):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def schedule_rows(spark, table, rows):
    """Staged rows of one table from (feed_id, {column: value}) pairs."""
    cols = ["feed_id"] + SCHEDULE_COLUMNS[table].names
    data = [tuple([fid] + [vals.get(c) for c in cols[1:]]) for fid, vals in rows]
    return spark.createDataFrame(data, staged_schema(table))


def registry(spark, feeds):
    return spark.createDataFrame(
        [(fid, "0", d, None, None, c) for fid, d, c in feeds],
        "feed_id bigint, version string, date date, link string, file binary, consumed boolean",
    )


def test_terminal_stops_first_and_last_calls(spark):
    trips = schedule_rows(spark, "trips", [(1, {"trip_id": 1}), (1, {"trip_id": 2})])
    calls = schedule_rows(spark, "stop_times", [
        (1, {"trip_id": 1, "stop_id": "A", "stop_sequence": 2}),
        (1, {"trip_id": 1, "stop_id": "B", "stop_sequence": 9}),
        (1, {"trip_id": 1, "stop_id": "C", "stop_sequence": 10}),
        (1, {"trip_id": 2, "stop_id": "D", "stop_sequence": 1}),
        (1, {"trip_id": 3, "stop_id": "E", "stop_sequence": 1}),
    ])
    reg = registry(spark, [(1, dt.date(2024, 1, 1), True)])
    cur = sch.current_schedule({"trips": trips, "stop_times": calls}, reg)
    got = {r.stop_id for r in sch.terminal_stops(cur["trips"], cur["stop_times"]).collect()}
    assert got == {"A", "C", "D"}
    ends = sch.trip_endpoints(cur["trips"], cur["stop_times"]).collect()
    assert sorted((r.trip_id, r.endpoint, r.stop_id) for r in ends) == [
        (1, "first", "A"), (1, "last", "C"), (2, "first", "D"), (2, "last", "D")]


def test_current_schedule_newest_feed_wins_and_conflicts_drop(spark):
    stops = schedule_rows(spark, "stops", [
        (1, {"stop_id": "1", "stop_name": "old"}),
        (2, {"stop_id": "1", "stop_name": "new"}),
        (1, {"stop_id": "2", "stop_name": "kept"}),
        (2, {"stop_id": "2", "stop_name": "x"}),
        (2, {"stop_id": "2", "stop_name": "y"}),
        (2, {"stop_id": "3", "stop_name": "same"}),
        (2, {"stop_id": "3", "stop_name": "same"}),
        (2, {"stop_id": None, "stop_name": "nokey"}),
        (9, {"stop_id": "4", "stop_name": "unregistered"}),
    ])
    reg = registry(spark, [(1, dt.date(2024, 1, 1), True), (2, dt.date(2024, 2, 1), False)])
    cur = sch.current_table(stops, "stops", sch.feed_precedence(reg))
    got = {r.stop_id: (r.stop_name, r.source_feed_id) for r in cur.collect()}
    assert got == {"1": ("new", 2), "3": ("same", 2)}


def test_merge_replaces_whole_rows_even_with_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    staged = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = fd.merge_keyed(target, staged, ["k"])
    assert sorted((r.k, r.v) for r in once.collect()) == [(1, "a"), (2, None), (3, "c")]
    twice = fd.merge_keyed(once.drop("from_staged"), staged, ["k"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_feed_violations_rules(spark):
    trips = schedule_rows(spark, "trips", [
        (1, {"trip_id": None}),
        (1, {"trip_id": 5, "block": "12345678"}),
        (1, {"trip_id": 6, "trip_headsign": "A"}),
        (1, {"trip_id": 6, "trip_headsign": "B"}),
        (1, {"trip_id": 7}), (1, {"trip_id": 7}),
    ])
    got = {(r.row_key, r.column_name, r.rule) for r in fd.feed_violations({"trips": trips}).collect()}
    assert got == {("", "trip_id", "null_key"), ("5", "block", "too_long"), ("6", None, "duplicate_key")}


# Response bodies below are made up for the test.
VEHICLE_OK = ("<vehicles><vehicle><number>020</number><trip>7</trip><last_message>1/15/2024 2:00:00 AM</last_message></vehicle>"
              "<vehicle><number>020</number><trip>8</trip><last_message>1/15/2024 2:00:00 AM</last_message></vehicle>"
              "<vehicle><number>020</number><trip>null_trip</trip><last_message>1/15/2024 2:05:00 AM</last_message></vehicle></vehicles>")


def responses_df(spark, rows):
    return spark.createDataFrame(
        [(i, kind, key, sweep, poll, att, fetched, body) for i, kind, key, sweep, poll, att, fetched, body in rows],
        "response_id bigint, kind string, request_key string, sweep_id bigint, poll_id bigint, attempt int, "
        "fetched_at timestamp, body string",
    )


def test_response_status_labels(spark):
    bodies = {
        1: "<vehicles><errorMessage>Vehicle not found</errorMessage></vehicles>",
        2: "<vehicles><timestamp>1/15/2024 2:00:00 AM</timestamp></vehicles>",
        3: "<vehicles><vehicle><number>1</number><trip>null_trip</trip></vehicle></vehicles>",
        4: "<vehicles><vehicle><number>1</number><trip>12",
        5: "<html><head><title>503</title></head><body>retry</body></html>",
        6: None,
        7: VEHICLE_OK,
    }
    df = responses_df(spark, [(i, "vehicle", "020", None, i, 1, ts(12), b) for i, b in bodies.items()]
                      + [(7, "vehicle", "020", None, 7, 1, ts(12), VEHICLE_OK)])
    got = {r.response_id: (r.status, r.children) for r in resp.response_status(df).collect()}
    assert got == {1: ("error", 0), 2: ("empty", 0), 3: ("no_valid_trip", 1), 4: ("malformed", 0),
                   5: ("malformed", 0), 6: ("no_body", 0), 7: ("ok", 3)}
    q = {(r.response_id, r.reason) for r in resp.response_quarantine(df).collect()}
    assert q == {(1, "error"), (4, "malformed"), (5, "malformed"), (6, "no_body"), (7, "duplicate")}


def test_response_status_around_the_root(spark):
    """Prolog, comments and space may surround the root element; other text may not."""
    bodies = {
        1: '<?xml version="1.0"?>\n<!-- made up > for the test -->\n<!DOCTYPE vehicles>\n' + VEHICLE_OK,
        2: VEHICLE_OK + "\n<!-- end -->\n",
        3: VEHICLE_OK + "text after the end",
        4: VEHICLE_OK + "<other></other>",
    }
    df = responses_df(spark, [(i, "vehicle", "020", None, i, 1, ts(12), b) for i, b in bodies.items()])
    got = {r.response_id: r.status for r in resp.response_status(df).collect()}
    assert got == {1: "ok", 2: "ok", 3: "malformed", 4: "malformed"}


def test_element_names_are_case_sensitive(spark):
    """Elements that differ in case only (made up here) are no reports and no error."""
    prepare(spark)
    bodies = {
        1: "<vehicles><Vehicle><number>020</number><trip>1</trip></Vehicle></vehicles>",
        2: VEHICLE_OK.replace("</vehicles>", "<ErrorMessage>none</ErrorMessage></vehicles>"),
    }
    df = responses_df(spark, [(i, "vehicle", "020", None, i, 1, ts(12), b) for i, b in bodies.items()])
    got = {r.response_id: (r.status, r.children) for r in resp.response_status(df).collect()}
    assert got == {1: ("empty", 0), 2: ("ok", 3)}


def test_history_keeps_a_null_vehicle(spark):
    """Reports without a vehicle number (made up here) count as one vehicle in cadence, gate and history."""
    reports = spark.createDataFrame(
        [(i, 1, i, 1, ts(12, i), ts(11, i), 5, v, None, 21.0, -157.0, 0.0, "3", None) for i, v in enumerate([None, "020", None], 1)],
        "response_id long, pos int, poll_id long, attempt int, fetched_at timestamp, last_message_at timestamp, trip_id long, "
        "vehicle string, driver long, latitude double, longitude double, adherence double, route string, headsign string",
    )
    table = spark.createDataFrame([], "number string, driver long, latitude double, longitude double, adherence double, "
                                      "last_message timestamp, route string, updated_on timestamp")
    assert veh.report_cadence(reports).count() == 3
    assert veh.vehicle_cadence_gate(reports).count() == 3
    for prior in (table, veh.upsert_vehicle_positions(table, reports.limit(1))):
        audit = veh.vehicle_audit(prior, reports)
        state = {tuple(r) for r in veh.vehicle_state_from_audit(prior, audit).collect()}
        assert state == {tuple(r) for r in veh.upsert_vehicle_positions(prior, reports).collect()}
        assert len(state) == 2


def test_latest_report_prefers_time_then_first_position(spark):
    df = responses_df(spark, [(1, "vehicle", "020", None, 1, 1, ts(12), VEHICLE_OK)])
    row = veh.latest_reports_from_documents(resp.parse_vehicles(df)).collect()
    assert [(r.trip_id, r.pos, r.vehicle) for r in row] == [(7, 1, "20")]
    grouped = veh.latest_report(veh.valid_trip_reports(resp.vehicles_xml_scan(df))).collect()
    assert [(r.trip_id, r.pos) for r in grouped] == [(7, 1)]


def arrivals_body(vehicles):
    kids = "".join(
        f"<arrival><id>{i}</id><trip>100</trip><route>3</route><vehicle>{v}</vehicle>"
        f"<stopTime>12:05 PM</stopTime><date>1/15/2024</date><canceled>0</canceled></arrival>"
        for i, v in enumerate(vehicles, 1)
    )
    return f"<stopTimes><stop>41</stop>{kids}</stopTimes>"


def test_assignment_changes_are_not_deduplication(spark):
    df = responses_df(spark, [
        (i, "arrivals", "41", 1, None, 1, ts(12, i), arrivals_body([v]))
        for i, v in enumerate(["A", "???", "A", "B", "A"], 1)
    ])
    scan = resp.arrivals_xml_scan(df)
    got = [r.vehicle for r in arr.assignment_changes(scan).orderBy("fetched_at").collect()]
    assert got == ["A", "B", "A"]
    rows = {r.response_id: r.vehicle for r in arr.arrival_rows(scan).collect()}
    assert rows[2] is None
    assert {r.response_id for r in arr.assigned_arrivals(scan).collect()} == {1, 3, 4, 5}


def test_upsert_trip_assignments_keeps_first_route_and_canceled(spark):
    target = spark.createDataFrame([], "trip_id bigint, active boolean, canceled boolean, route string, "
                                       "vehicle_number string, vehicle_last_updated timestamp")
    changes = spark.createDataFrame([
        (1, 1, 1, ts(12), 100, "A", "3", False),
        (2, 1, 1, ts(13), 100, "B", "9", True),
    ], "response_id bigint, pos int, sweep_id bigint, fetched_at timestamp, trip_id bigint, vehicle string, "
       "route string, canceled boolean")
    r = arr.upsert_trip_assignments(target, changes).collect()[0]
    assert (r.route, r.canceled, r.vehicle_number, r.active) == ("3", False, "B", True)
    assert r.vehicle_last_updated == ts(13).replace(tzinfo=None)


def test_roster_diff_and_counts(spark):
    prev = spark.createDataFrame([("1",), ("2",)], "vehicle_number string")
    cur = spark.createDataFrame([("2",), ("3",)], "vehicle_number string")
    d = arr.roster_diff(prev, cur)
    assert {(r.vehicle_number, r.change) for r in d.collect()} == {("1", "removed"), ("2", "kept"), ("3", "added")}
    c = arr.roster_counts(d).collect()[0]
    assert (c.added, c.removed, c.total) == (1, 1, 2)


def test_touch_if_changed_nulls_compare_equal(spark):
    old = spark.createDataFrame([(100, True, False, None, "20", ts(1))],
                                "trip_id bigint, active boolean, canceled boolean, route string, "
                                "vehicle_number string, vehicle_last_updated timestamp")
    new = spark.createDataFrame([(1, 1, 1, ts(12), 100, "20", None, False)],
                                "response_id bigint, pos int, sweep_id bigint, fetched_at timestamp, trip_id bigint, "
                                "vehicle string, route string, canceled boolean")
    r = arr.touch_if_changed(old, new).collect()[0]
    assert r.vehicle_last_updated == ts(1).replace(tzinfo=None)


def reports(spark, seconds, vehicle="7"):
    base = ts(12)
    rows = [(i + 1, vehicle, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + 1))
            for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "response_id bigint, vehicle string, last_message_at timestamp, fetched_at timestamp")


def test_report_cadence_largest_recent_gap(spark):
    got = [r.cadence_s for r in veh.report_cadence(reports(spark, [0, 20, 80, 100])).orderBy("response_id").collect()]
    assert got == [15, 20, 60, 60]
    eleven = [0] + [600 + 20 * i for i in range(10)]
    got = [r.cadence_s for r in veh.report_cadence(reports(spark, eleven)).orderBy("response_id").collect()]
    assert got[9] == 600 and got[10] == 20


def test_cadence_gate_replay(spark):
    g = veh.vehicle_cadence_gate(reports(spark, [0, 10, 60, 75, 100, 135])).orderBy("response_id").collect()
    assert [r.response_id for r in g] == [1, 3, 4, 6]
    assert [r.cadence_s for r in g] == [15, 15, 60, 60]


def test_fresh_reports_threshold_is_inclusive(spark):
    info = spark.createDataFrame([("007", ts(12))], "number string, last_message timestamp")
    latest = spark.createDataFrame([(1, "7", ts(12, 0, 14)), (2, "7", ts(12, 0, 15)), (3, "8", None)],
                                   "response_id bigint, vehicle string, last_message_at timestamp")
    assert {r.response_id for r in veh.fresh_reports(latest, info).collect()} == {2, 3}


def test_vehicles_due_strictly_after(spark):
    roster = spark.createDataFrame([("7",), ("9",)], "vehicle_number string")
    gate = spark.createDataFrame([("7", 1, ts(12), ts(12, 0, 15))],
                                 "vehicle string, response_id bigint, fetched_at timestamp, due_at timestamp")
    at15 = {r.vehicle for r in veh.vehicles_due(roster, gate, F.lit(ts(12, 0, 15))).collect()}
    at16 = {r.vehicle for r in veh.vehicles_due(roster, gate, F.lit(ts(12, 0, 16))).collect()}
    assert at15 == {"9"} and at16 == {"7", "9"}


def test_vehicle_audit_images_and_replay(spark):
    info = spark.createDataFrame([], "number string, driver bigint, latitude double, longitude double, adherence double, "
                                     "last_message timestamp, route string, updated_on timestamp")
    writes = spark.createDataFrame([
        (1, ts(12), "5", 9, 1.0, 2.0, 0.0, ts(11), "3"),
        (2, ts(13), "5", 9, 1.0, 2.0, 0.0, ts(11), "3"),
    ], "response_id bigint, fetched_at timestamp, vehicle string, driver bigint, latitude double, longitude double, "
       "adherence double, last_message_at timestamp, route string")
    audit = veh.vehicle_audit(info, writes)
    assert [(r.entry_no, r.action) for r in audit.orderBy("entry_no").collect()] == [
        (1, "INSERT"), (2, "UPDATE_OLD"), (3, "UPDATE_NEW")]
    rebuilt = veh.vehicle_state_from_audit(info, audit).collect()
    direct = veh.upsert_vehicle_positions(info, writes).collect()
    assert rebuilt == direct


def test_box_edges_are_excluded(spark):
    stops = spark.createDataFrame([("N", 21.32, -157.86), ("I", 21.31, -157.86)], "stop_id string, stop_lat double, stop_lon double")
    assert [r.stop_id for r in rider.stops_in_box(stops, 21.30, 21.32, -157.87, -157.85).collect()] == ["I"]


def test_quota_day_boundary_and_threshold(spark):
    df = spark.createDataFrame([
        (1, "arrivals", 1, dt.datetime(2024, 1, 2, 9, 59, 59, tzinfo=UTC)),
        (2, "arrivals", 1, dt.datetime(2024, 1, 2, 10, 0, 0, tzinfo=UTC)),
        (3, "vehicle", 2, dt.datetime(2024, 1, 2, 10, 0, 0, tzinfo=UTC)),
    ], "response_id bigint, kind string, attempt int, fetched_at timestamp")
    hits = {r.date: r.hits for r in usage.daily_api_hits(df).collect()}
    assert hits == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1}
    h = spark.createDataFrame([(dt.date(2024, 1, 2), 237499), (dt.date(2024, 1, 3), 237500)], "date date, hits bigint")
    q = {r.date: (r.api_count, r.limit_reached) for r in usage.quota_status(h, dt.date(2024, 1, 1), dt.date(2024, 1, 3)).collect()}
    assert q == {dt.date(2024, 1, 1): (0, False), dt.date(2024, 1, 2): (237499, False), dt.date(2024, 1, 3): (237500, True)}


def test_time_functions(spark):
    row = spark.range(1).select(
        tf.service_instant(F.lit("25:10:00"), F.lit(dt.date(2024, 1, 15))).alias("same_day"),
        tf.service_instant(F.lit("25:10:00"), F.lit(dt.date(2024, 1, 15)), rollover=True).alias("next_day"),
        tf.service_instant(F.lit("30:00:00"), F.lit(dt.date(2024, 1, 15))).alias("too_late"),
        tf.report_instant(F.lit("6/5/2023 1:02:03 PM")).alias("report"),
        tf.report_instant(F.lit(" 6/5/2023 1:02:03 PM")).alias("spaced"),
        tf.arrival_instant(F.lit("1/15/2024"), F.lit("12:05 PM")).alias("arrival"),
        tf.clock_seconds(F.lit("4:05:00")).alias("unpadded"),
        tf.clock_seconds(F.lit("4:65:00")).alias("bad"),
        tf.local_date(F.lit(dt.datetime(2024, 1, 2, 9, 59, 59, tzinfo=UTC))).alias("local"),
        tf.clock_label(F.lit(dt.datetime(2024, 1, 15, 22, 5, tzinfo=UTC))).alias("clock"),
    ).collect()[0]
    assert row.same_day == dt.datetime(2024, 1, 15, 11, 10)
    assert row.next_day == dt.datetime(2024, 1, 16, 11, 10)
    assert row.too_late is None and row.spaced is None and row.bad is None
    assert row.report == dt.datetime(2023, 6, 5, 23, 2, 3)
    assert row.arrival == dt.datetime(2024, 1, 15, 22, 5)
    assert row.unpadded == 4 * 3600 + 300
    assert row.local == dt.date(2024, 1, 1)
    assert row.clock == "12:05 PM"


def test_day_code_letters(spark):
    # 2024-01-14 is a Sunday.
    days = [dt.date(2024, 1, 14) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.c for r in df.select(tf.day_code("d").alias("c")).collect()] == list("smuttfa")


def test_wait_labels(spark):
    base = dt.datetime(2024, 1, 15, 12, 0, tzinfo=UTC)
    cases = {30: "a few seconds", 60: "a minute", 600: "10 minutes", 3000: "an hour", 4 * 3600: "4 hours",
             30 * 3600: "a day", 3 * 86400: "3 days", 40 * 86400: "a month", -600: "10 minutes"}
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=k)) for k in cases], "k int, t timestamp")
    got = {r.k: r.w for r in df.select("k", tf.wait_label("t", F.lit(base)).alias("w")).collect()}
    assert got == cases


def test_normalize_id(spark):
    vals = ["020", "000", " 3 ", "???", "W2", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r.n for r in df.select(normalize_id("v").alias("n")).collect()] == ["20", "0", "3", "???", "W2", None, None]
