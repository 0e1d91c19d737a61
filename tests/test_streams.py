"""Streams equal their batch counterparts across micro-batch splits and a restart.

Responses of the smallest tables are landed as several files in landing
order; a copy of an early response lands again in the last file.  The
stream runs over the first half, stops, and resumes from its checkpoint
after the rest has landed.
"""

from __future__ import annotations

import shutil
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from headway.operators import arrivals as arr
from headway.operators import usage
from headway.operators import vehicles as veh
from headway.plans import fleet
from headway.plans.inputs import Inputs
from headway.streaming import active_roster, assignment_changes, daily_hits, vehicle_cadence, vehicle_positions

PARTS = 4


@pytest.fixture(scope="module")
def landing(tmp_path_factory, sf0001):
    """A folder with the other tables and the responses split into landing files."""
    folder = tmp_path_factory.mktemp("landing")
    for t in ("vehicle_info", "trips_info", "feed_registry"):
        shutil.copy(f"{sf0001}/{t}.parquet", folder / f"{t}.parquet")
    table = pq.read_table(f"{sf0001}/responses.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("response_id", "ascending")]))
    n = table.num_rows
    cuts = [round(i * n / PARTS) for i in range(PARTS + 1)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(PARTS)]
    early_copy = table.slice(0, 5)
    import pyarrow as pa

    parts[-1] = pa.concat_tables([parts[-1], early_copy])
    return folder, parts


def land(folder, parts, upto):
    for i, p in enumerate(parts[:upto]):
        target = folder / f"responses-{i:04d}.parquet"
        if not target.exists():
            pq.write_table(p, target)


def run_in_two_steps(folder, parts, fn):
    land(folder, parts, PARTS // 2)
    fn()
    land(folder, parts, PARTS)
    return fn()


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_assignment_changes_stream(spark, landing):
    folder, parts = landing
    out = run_in_two_steps(folder, parts, lambda: assignment_changes.stream_assignment_changes(
        spark, str(folder), max_files_per_trigger=1))
    inp = Inputs(spark, str(folder))
    batch = arr.assignment_changes(inp.arrivals, "sweep", order=["response_id", "pos"]).select(*out.columns)
    assert bag(out) == bag(batch)


def test_vehicle_cadence_stream(spark, landing):
    folder, parts = landing
    out = run_in_two_steps(folder, parts, lambda: vehicle_cadence.stream_vehicle_cadence(
        spark, str(folder), max_files_per_trigger=1))
    inp = Inputs(spark, str(folder))
    batch = veh.vehicle_cadence_gate(inp.latest, order=["response_id"]).select(*out.columns)
    assert bag(out) == bag(batch)
    assert out.count() == out.select("response_id").distinct().count()


def test_rows_count_however_late_they_land(spark, landing, tmp_path):
    """Made-up lateness: the last files hold responses fetched 13 and 48 hours before the others."""
    import pyarrow as pa

    folder, parts = landing
    for t in ("vehicle_info", "trips_info", "feed_registry"):
        shutil.copy(folder / f"{t}.parquet", tmp_path)
    late = []
    for part, hours in zip(parts, (0, 0, 13, 48)):
        k = part.column_names.index("fetched_at")
        at = pc.subtract(part["fetched_at"], pa.scalar(hours * 3600 * 10**6, pa.duration("us")))
        late.append(part.set_column(k, "fetched_at", at.cast(part.schema.field(k).type)))
    land(tmp_path, late, PARTS)
    inp = Inputs(spark, str(tmp_path))
    gated = vehicle_cadence.stream_vehicle_cadence(spark, str(tmp_path), max_files_per_trigger=1)
    assert bag(gated) == bag(veh.vehicle_cadence_gate(inp.latest, order=["response_id"]).select(*gated.columns))
    changes = assignment_changes.stream_assignment_changes(spark, str(tmp_path), max_files_per_trigger=1)
    assert bag(changes) == bag(arr.assignment_changes(inp.arrivals, "sweep", order=["response_id", "pos"]).select(*changes.columns))


def test_vehicle_positions_stream(spark, landing):
    folder, parts = landing
    out = run_in_two_steps(folder, parts, lambda: vehicle_positions.stream_vehicle_positions(
        spark, str(folder), max_files_per_trigger=1))
    inp = Inputs(spark, str(folder))
    gate = veh.vehicle_cadence_gate(inp.latest, order=["response_id"])
    writes = inp.latest.join(gate.select("response_id"), "response_id", "left_semi")
    assert bag(out) == bag(veh.upsert_vehicle_positions(inp.vehicle_info, writes, ["response_id"]))
    audit = vehicle_positions.stream_audit(spark, str(folder)).drop("log_date")
    assert bag(audit.select(*sorted(audit.columns))) == bag(
        veh.vehicle_audit(inp.vehicle_info, writes, ["response_id"]).select(*sorted(audit.columns)))


def test_daily_hits_stream(spark, landing):
    folder, parts = landing
    out = run_in_two_steps(folder, parts, lambda: daily_hits.stream_daily_hits(
        spark, str(folder), max_files_per_trigger=1))
    inp = Inputs(spark, str(folder))
    batch = usage.daily_api_hits(inp.responses).withColumn("limit_reached", usage.limit_reached("hits"))
    assert bag(out) == bag(batch)


def test_active_roster_stream_one_sweep_per_file(spark, tmp_path, sf0001):
    """Each landed file holds whole sweeps; every sweep is applied once, in order."""
    folder = tmp_path / "sweeps"
    folder.mkdir()
    shutil.copy(f"{sf0001}/trips_info.parquet", folder / "trips_info.parquet")
    table = pq.read_table(f"{sf0001}/responses.parquet")
    arrivals = table.filter(pc.equal(table["kind"], "arrivals"))
    sweeps = sorted(set(arrivals["sweep_id"].to_pylist()))
    for i, s in enumerate(sweeps):
        pq.write_table(arrivals.filter(pc.equal(arrivals["sweep_id"], s)), folder / f"responses-{i:04d}.parquet")
    out = active_roster.stream_active_roster(spark, str(folder), max_files_per_trigger=1)
    inp = Inputs(spark, str(folder))
    order = fleet.sweep_order(inp.status)
    _, c = fleet.sweep_states(inp.trips_info, inp.changes("sweep"), order)
    batch = fleet.per_sweep_rosters(inp.trips_info, c, order).select(*out.columns)
    assert bag(out) == bag(batch)


def test_feed_ingest_one_feed_per_batch(spark, tmp_path, sf001):
    """Feeds land one at a time in apply order; the final report equals the batch load."""
    from headway.plans import feeds as feed_jobs
    from headway.sources.schemas import SCHEDULE_TABLES
    from headway import storage
    from headway.session import warehouse_root
    from headway.streaming import feed_ingest
    from headway.streaming.common import stream_root

    folder = tmp_path / "feeds"
    folder.mkdir()
    for t in SCHEDULE_TABLES:
        shutil.copy(f"{sf001}/{t}.parquet", folder / f"{t}.parquet")
    reg = pq.read_table(f"{sf001}/feed_registry.parquet").to_pylist()
    pending = sorted([r for r in reg if r["consumed"] is False], key=lambda r: (r["date"], r["version"], r["feed_id"]))
    others = [r for r in reg if r["consumed"] is not False]
    schema = pq.read_table(f"{sf001}/feed_registry.parquet").schema
    import pyarrow as pa

    pieces = ([others] if others else []) + [[r] for r in pending]
    for i, rows in enumerate(pieces):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), folder / f"feed_registry-{i:04d}.parquet")
    out = feed_ingest.stream_feed_ingest(spark, str(folder), max_files_per_trigger=1)
    batch = feed_jobs.schedule_feed_load(spark, sf001)
    assert bag(out) == bag(batch)
    loads = f"{stream_root(spark, 'feed_ingest', str(folder))}/load"
    for t in SCHEDULE_TABLES:
        landed, loaded = (storage.read_latest(spark, root, f"schedule/{t}") for root in (loads, warehouse_root(spark)))
        assert bag(landed.select(*loaded.columns)) == bag(loaded), t
