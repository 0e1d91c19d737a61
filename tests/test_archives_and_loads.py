"""Feed archives round trip, and laws of the schedule load."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway import storage
from headway.operators import feeds as fd
from headway.plans import feeds as feed_jobs
from headway.plans.inputs import Inputs
from headway.session import WAREHOUSE_CONF, warehouse_root
from headway.sources import archives as arc
from headway.sources import zip_records


@pytest.fixture
def own_warehouse(spark, tmp_path):
    """A warehouse that no other test writes to."""
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield
    spark.conf.unset(WAREHOUSE_CONF)


def test_member_records_keep_quoted_line_breaks():
    text = io.StringIO('h1,h2\n\n1,""\n2,\n   \n3,"two\nlines"\n', newline="")
    items = list(zip_records.member_records(text))
    assert items[:-1] == [(1, '1,""'), (2, "2,"), (3, '3,"two\nlines"')]
    assert items[-1] == 4


def test_archive_reader_statuses_and_typed_rows(spark, tmp_path):
    # A made-up feed: one stop_times member, members that are skipped or unknown, and a broken file.
    folder = tmp_path / "archives"
    folder.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("stop_times.txt",
                   "trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,pickup_type,"
                   "drop_off_type,shape_dist_traveled,timepoint,stop_code\n"
                   '1,08:00:00,08:00:00,"A, north",1,"",0,0,,1,11\n'
                   '1,08:05:00,08:05:00,B,2,"say ""hi""",0,0,1.5,1,12\n'
                   "1,08:10:00,08:10:00,C,x,,0,0,,1,13\n"
                   "1,08:15:00\n\n")
        z.writestr("agency.txt", "agency_id\n1\n")
        z.writestr("notes.txt", "a\nb\n")
    (folder / "7.zip").write_bytes(buf.getvalue())
    (folder / "8.zip").write_bytes(b"not a zip")
    rows = arc.archive_rows(spark, str(folder)).collect()
    status = Counter((r.feed_id, r.table_name, r.status) for r in rows if r.status != "record")
    assert status == Counter({(7, "stop_times", "ok"): 1, (7, "agency", "skipped"): 1, (7, "notes", "unknown"): 1,
                              (8, None, "bad_archive"): 1})
    records = arc.feed_text_clean(arc.archive_rows(spark, str(folder)))
    good, bad = arc.feed_csv_load(records)
    g = sorted((r.stop_sequence, r.stop_id, r.stop_headsign, r.shape_dist_traveled) for r in good.collect())
    assert g == [(1, "A, north", "", None), (2, "B", 'say "hi"', 1.5)]
    assert sorted((r.record_no, r.reason) for r in bad.collect()) == [(3, "bad_value"), (4, "field_count")]


@pytest.mark.parametrize(("damage", "status"), [(b"\xff\xfe", "bad_encoding"), (None, "bad_archive")])
def test_damaged_members_load_no_rows(spark, tmp_path, damage, status):
    # A made-up feed whose stops are damaged in the middle: by bytes that are no text, or after packing.
    lines = [f"{i},stop {i}\n".encode() for i in range(60_000)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("stops.txt", b"".join([b"stop_id,stop_name\n", *lines[:30_000], damage or b"", *lines[30_000:]]))
        z.writestr("routes.txt", "route_id\n1\n2\n")
    data = bytearray(buf.getvalue())
    if damage is None:
        data[len(data) // 2] ^= 1
    (tmp_path / "5.zip").write_bytes(data)
    rows = arc.archive_rows(spark, str(tmp_path)).collect()
    assert Counter((r.table_name, r.status) for r in rows) == {("stops", status): 1, ("routes", "ok"): 1, ("routes", "record"): 2}


def test_schedule_load_rerun_changes_nothing(spark, sf001):
    """Loading, then loading again over the written registry, leaves the tables as they were."""
    inp = Inputs(spark, sf001)
    root = warehouse_root(spark) + "/rerun-law"
    feed_jobs.load_schedule(spark, inp.staged, inp.registry, root)
    first = {t: Counter(map(tuple, storage.read_latest(spark, root, f"schedule/{t}").collect())) for t in inp.staged}
    registry = storage.read_latest(spark, root, "feed_registry")
    feed_jobs.load_schedule(spark, inp.staged, registry, root, go_on=True)
    second = {t: Counter(map(tuple, storage.read_latest(spark, root, f"schedule/{t}").collect())) for t in inp.staged}
    assert first == second


def test_load_report_counts(spark, sf001):
    inp = Inputs(spark, sf001)
    checks = fd.table_checks(inp.staged)
    report = fd.feed_load_report(inp.registry, checks).collect()
    assert {r.feed_id for r in report} == {r.feed_id for r in inp.registry.collect()}
    for r in report:
        assert r.status == ("empty" if r.tables_staged == 0 else "ok" if r.tables_failed == 0 else "failed")


def test_nearby_stops_equals_filtered_pairs(spark, sf001):
    from headway.operators import rider

    inp = Inputs(spark, sf001)
    stops = inp.current("stops")
    got = Counter(map(tuple, rider.nearby_stops(inp.rider_points, stops).collect()))
    pts = [(r.point_id, r.lat, r.lng) for r in inp.rider_points.collect()]
    sts = [(r.stop_id, r.stop_lat, r.stop_lon) for r in stops.collect()]
    brute = Counter(
        (p, s) for p, lat, lng in pts if lat is not None and lng is not None
        for s, slat, slon in sts if slat is not None and slon is not None
        and lat - 0.005 < slat < lat + 0.005 and lng - 0.005 < slon < lng + 0.005
    )
    assert got == brute


FEEDS = "feed_id long, version string, date date, link string, file binary, consumed boolean"


def _feed(feed_id, day, consumed):
    return feed_id, f"v{feed_id}", dt.date(2026, 1, day), None, None, consumed


def _load_stops(spark, inp, stops, feeds, root, go_on=False, broken=()):
    """Load made-up feeds of one stop each; feeds in ``broken`` also stage a route without a key."""
    rows = [{"feed_id": f, "stop_id": "s", "stop_name": name} for f, name in stops]
    staged = {t: df.limit(0) for t, df in inp.staged.items()}
    for table, made in (("stops", rows), ("routes", [{"feed_id": f} for f in broken])):
        schema = staged[table].schema
        staged[table] = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema)
    registry = feeds if not isinstance(feeds, list) else spark.createDataFrame(feeds, FEEDS)
    feed_jobs.load_schedule(spark, staged, registry, root, go_on=go_on)
    return [r.stop_name for r in storage.read_latest(spark, root, "schedule/stops").collect()]


@pytest.mark.parametrize("case", ["older feed fails a table", "older feed comes after a loaded one"])
def test_rerun_keeps_the_order_of_merges(spark, sf0001, case):
    """Feeds share one stop; loading again over the written registry does not bring an older merge back on top."""
    inp = Inputs(spark, sf0001)
    root = f"{warehouse_root(spark)}/merge-order/{len(case)}"
    stops = [(1, "old"), (2, "new")]
    if case == "older feed fails a table":
        feeds, broken, expected = [_feed(1, 1, False), _feed(2, 2, False)], [1], ["new"]
    else:
        feeds, broken, expected = [_feed(1, 1, False), _feed(2, 2, True)], [], ["old"]
    assert _load_stops(spark, inp, stops, feeds, root, broken=broken) == expected
    written = storage.read_latest(spark, root, "feed_registry")
    assert {r.feed_id: r.consumed for r in written.collect()} == {1: not broken, 2: True}
    assert _load_stops(spark, inp, stops, written, root, go_on=True, broken=broken) == expected


def test_later_load_merges_onto_stored_tables(spark, sf0001):
    """A third feed arrives after a first load: its stop replaces the stored one."""
    inp = Inputs(spark, sf0001)
    root = f"{warehouse_root(spark)}/merge-onto"
    assert _load_stops(spark, inp, [(1, "a"), (2, "b")], [_feed(1, 1, True), _feed(2, 2, False)], root) == ["b"]
    later = storage.read_latest(spark, root, "feed_registry").unionByName(spark.createDataFrame([_feed(3, 3, False)], FEEDS))
    assert _load_stops(spark, inp, [(1, "a"), (2, "b"), (3, "c")], later, root, go_on=True) == ["c"]


def test_daily_counter_adds_up_over_folders(spark, sf0001, own_warehouse, tmp_path):
    """Two folders that share responses in turn, one of them again: the counter holds each response once."""
    from headway.operators import usage
    from headway.plans import responses as response_jobs

    everything = Inputs(spark, sf0001).responses
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    everything.filter("response_id % 3 <> 0").write.parquet(f"{first}/responses.parquet")
    everything.filter("response_id % 3 <> 1").write.parquet(f"{second}/responses.parquet")
    for folder in (first, second, first):
        response_jobs.daily_api_hits(spark, folder)
    expected = {r.date: r.hits for r in usage.daily_api_hits(everything).collect()}
    assert {r.date: r.hits for r in storage.read_latest(spark, warehouse_root(spark), "api_hits_count").collect()} == expected


def test_vehicle_history_appends_by_run(spark, sf001, sf0001, own_warehouse):
    """Runs over two folders, one again: the history holds both, each once."""
    from headway.plans import fleet

    sizes = [fleet.vehicle_audit(spark, folder).count() for folder in (sf0001, sf001, sf0001)]
    assert storage.read_runs(spark, warehouse_root(spark), "vehicle_info_audit").count() == sizes[0] + sizes[1]


def test_trip_table_after_any_sweep(spark, sf0001):
    """Stored trip versions give the same tables as applying sweeps one after another."""
    from headway.operators import arrivals as arr
    from headway.plans import fleet

    inp = Inputs(spark, sf0001)
    sweeps = fleet.sweep_order(inp.arrival_status).checkpoint()
    final, c = fleet.sweep_states(inp.trips_info, inp.changes("sweep"), sweeps)
    c = c.checkpoint()
    versions = fleet.trip_versions(inp.trips_info, c).checkpoint()
    state = inp.trips_info
    for rank in (1, 2, 3):
        state = arr.upsert_trip_assignments(arr.deactivate_trips(state), c.filter(F.col("sweep_rank") == rank)).checkpoint()
        assert Counter(map(tuple, fleet.trips_after_sweep(versions, rank).collect())) == Counter(map(tuple, state.collect()))
    last = sweeps.count()
    assert Counter(map(tuple, fleet.trips_after_sweep(versions, last).collect())) == Counter(map(tuple, final.collect()))


def test_without_sweeps_the_trip_table_stays(spark, sf0001):
    from headway.plans import fleet

    inp = Inputs(spark, sf0001)
    none = fleet.sweep_order(inp.arrival_status.limit(0))
    final, _ = fleet.sweep_states(inp.trips_info, inp.changes("sweep"), none)
    assert final.filter("active").count() == inp.trips_info.filter("active").count() > 0
