"""Feed jobs: validation, the schedule load, registry bookkeeping and snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import storage
from headway.functions.time import local_stamp
from headway.operators import feeds as fd
from headway.operators import schedule as sch
from headway.operators._util import small_side
from headway.plans.inputs import Inputs, instant
from headway.plans.schedule import write_schedule
from headway.session import warehouse_root
from headway.sources.schemas import SCHEDULE_TABLES


def feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows of every feed that break a key or length rule."""
    return fd.feed_violations(Inputs(spark, folder).staged)


def feed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered feed: staged tables and rows, failed tables and overall status."""
    inp = Inputs(spark, folder)
    return fd.feed_load_report(inp.registry, fd.table_checks(inp.staged))


def pending_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Registered feeds waiting to be loaded (consumed is false)."""
    return fd.pending_feeds(Inputs(spark, folder).registry)


def feed_apply_order(spark: SparkSession, folder: str) -> DataFrame:
    """Pending feeds numbered in the order the load applies them (later wins)."""
    return fd.feed_apply_order(Inputs(spark, folder).registry)


def mark_feeds_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """Registry with consumed set on pending feeds whose staged tables all pass."""
    inp = Inputs(spark, folder)
    return fd.mark_feeds_consumed(inp.registry, fd.table_checks(inp.staged)).select(
        "feed_id", "version", "date", "consumed"
    )


def found_feeds(registry: DataFrame, days_later: int = 7) -> DataFrame:
    """Feeds a scan of the feed site reports: every known feed and its next issue."""
    known = registry.select("version", "date", "link")
    nxt = registry.select("version", F.date_add("date", days_later).alias("date"), "link")
    return known.unionByName(nxt)


def register_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Register newly found feeds as pending; store the registry; return the added rows."""
    inp = Inputs(spark, folder)
    added, new_registry = fd.register_feeds(inp.registry, found_feeds(inp.registry))
    path = storage.write_version(new_registry, warehouse_root(spark), "feed_registry")
    stored = spark.read.parquet(path)
    return stored.join(inp.registry.select("feed_id"), "feed_id", "left_anti").select(
        "version", "date", "feed_id", "link", "consumed"
    )


def merge_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged stops of pending feeds into the loaded stops."""
    inp = Inputs(spark, folder)
    return fd.merge_feed_table(inp.staged["stops"], inp.registry, "stops")


def feed_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys staged by pending feeds classified against the loaded trips."""
    inp = Inputs(spark, folder)
    return fd.feed_table_changes(inp.staged["trips"], inp.registry, "trips")


def feed_diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What loading each pending feed would change: keys per table by kind of change."""
    inp = Inputs(spark, folder)
    return fd.feed_diff_summary(inp.staged, inp.registry)


def load_schedule(spark: SparkSession, staged: dict[str, DataFrame], registry: DataFrame, root: str,
                  go_on: bool = False, rebuild: bool = False) -> DataFrame:
    """Run the schedule load and write everything it produces.

    Writes the seven tables, the quarantined violations, which feed's tables
    were merged by which load, the per-feed report, the terminal stops and
    the registry with ok feeds marked consumed.  Only pending feeds are validated.

    With ``go_on``, the load continues from what earlier loads stored below
    ``root``: it merges onto their tables, and never a feed's table that one
    of them has merged.  Add ``rebuild`` when the registry gained feeds that
    came loaded: the tables are then built anew, in the same order of merges.

    Tables are written as new versions, merges after them and the registry
    last.  A load stopped half way and run again merges the same rows again,
    which changes nothing.
    """
    merged = storage.read_latest(spark, root, "feed_merges") if go_on else None
    load = 1 if merged is None else (merged.agg(F.max("load")).first()[0] or 0) + 1
    current = None
    if merged is not None and not rebuild:
        current = {t: storage.read_latest(spark, root, f"schedule/{t}") for t in staged}
    pending = small_side(fd.pending_feeds(registry).select("feed_id"))
    waiting = {t: rows.join(pending, "feed_id", "left_semi") for t, rows in staged.items()}
    violations = storage.store(fd.feed_violations(waiting), root, "feed_violations")
    checks = storage.store(fd.table_checks(waiting, violations), root, "feed_table_checks")
    merges = fd.next_merges(registry, checks, merged, load)
    out = fd.schedule_load(staged, registry, checks, violations, merges, load, current)
    paths = write_schedule({t: out[t] for t in staged}, root)
    stored = {t: spark.read.parquet(p) for t, p in paths.items()}
    side = storage.write_all({
        "quarantine": lambda: storage.write_version(out["quarantine"], root, "feed_quarantine"),
        "report": lambda: storage.write_version(out["report"], root, "feed_load_log"),
        "terminal_stops": lambda: storage.write_version(
            sch.terminal_stops(stored["trips"], stored["stop_times"]), root, "terminal_stops"),
    })
    storage.write_version(merges, root, "feed_merges")
    storage.write_version(out["registry"], root, "feed_registry")
    return spark.read.parquet(side["report"])


def schedule_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole schedule load over a folder's registry and staged tables."""
    inp = Inputs(spark, folder)
    return load_schedule(spark, inp.staged, inp.registry, warehouse_root(spark))


def feed_snapshot(spark: SparkSession, folder: str, as_of: str | dt.datetime = "2026-03-02T00:00:00Z",
                  empty_sources: bool = False) -> DataFrame:
    """Archive every current schedule table as ``<table>_<local yyyyMMddHHmmss>``.

    Returns the manifest (table, archive name, rows copied).  With
    ``empty_sources`` the stored tables are replaced by empty versions.
    """
    inp = Inputs(spark, folder)
    root = warehouse_root(spark)
    suffix = spark.range(1).select(local_stamp(instant(as_of)).alias("s")).first()["s"]
    names = [t for t in SCHEDULE_TABLES if not any(ch.isdigit() for ch in t)]

    def archive(t: str):
        return lambda: storage.write_version(inp.current(t), root, f"archive/{t}_{suffix}")

    paths = storage.write_all({t: archive(t) for t in names})
    parts = [
        spark.read.parquet(paths[t]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit(f"{t}_{suffix}").alias("archive_name"), "row_count"
        )
        for t in names
    ]
    if empty_sources:
        storage.write_all({
            t: (lambda t=t: storage.write_version(inp.current(t).limit(0), root, f"schedule/{t}")) for t in names
        })
    return reduce(DataFrame.unionByName, parts)


def feed_archive_members(spark: SparkSession, archives: str) -> DataFrame:
    """Schedule members of every archive below ``archives`` with their data lines.

    Members that are not loaded are stored with their status instead of
    failing the job.
    """
    from headway.sources import archives as arc

    rows = arc.archive_rows(spark, archives)
    storage.write_version(arc.archive_status(rows), warehouse_root(spark), "archive_status")
    return arc.feed_archive_members(rows)


def feed_text_clean(spark: SparkSession, archives: str) -> DataFrame:
    """Numbered CSV records of every loaded member of every archive."""
    from headway.sources import archives as arc

    return arc.feed_text_clean(arc.archive_rows(spark, archives, arc.LOADED_MEMBERS))


def feed_csv_load(spark: SparkSession, archives: str, table: str = "stop_times") -> DataFrame:
    """Typed staged rows of one table from the archives; bad records are quarantined."""
    from headway.sources import archives as arc

    good, bad = arc.feed_csv_load(arc.feed_text_clean(arc.archive_rows(spark, archives, (table,))), table)
    storage.write_version(bad, warehouse_root(spark), f"csv_quarantine/{table}")
    return good
