"""Feed bookkeeping and validation: registry, checks, merges and snapshots.

Every check starts from the distinct staged rows of a table (exact repeats
count once), computed once per table and shared by the violation list, the
per-feed counts and the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators._util import is_small, small_side
from headway.operators.schedule import current_table, feed_precedence, keys_present
from headway.sources.schemas import SCHEDULE_COLUMNS, SCHEDULE_KEYS, SCHEDULE_TABLES, TEXT_LIMITS

VIOLATION_COLUMNS = ["feed_id", "table_name", "row_key", "column_name", "rule"]


def row_key(keys: list[str] | tuple[str, ...]) -> Column:
    """Key values joined by '|', a null value written as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def keyed_counts(distinct_rows: DataFrame, table: str) -> DataFrame:
    """Distinct staged rows per feed and non-null key (more than one is a duplicate key)."""
    keys = list(SCHEDULE_KEYS[table])
    return distinct_rows.filter(keys_present(keys)).groupBy("feed_id", *keys).agg(F.count(F.lit(1)).alias("n"))


def table_violations(distinct_rows: DataFrame, table: str, per_key: DataFrame | None = None) -> DataFrame:
    """Key and length violations of one staged table's distinct rows."""
    keys = list(SCHEDULE_KEYS[table])
    rk = row_key(keys)
    checks = [
        F.when(F.col(k).isNull(), F.struct(F.lit(k).alias("column_name"), F.lit("null_key").alias("rule")))
        for k in keys
    ] + [
        F.when(F.char_length(F.col(c)) > limit, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")))
        for c, limit in TEXT_LIMITS.get(table, {}).items()
    ]
    per_row = (
        distinct_rows.select("feed_id", rk.alias("row_key"), F.explode(F.array(*checks)).alias("v"))
        .filter(F.col("v").isNotNull())
        .select("feed_id", F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.rule")
    )
    per_key = per_key if per_key is not None else keyed_counts(distinct_rows, table)
    dup = per_key.filter(F.col("n") > 1).select(
        "feed_id", F.lit(table).alias("table_name"), rk.alias("row_key"),
        F.lit(None).cast("string").alias("column_name"), F.lit("duplicate_key").alias("rule"),
    )
    return per_row.unionByName(dup).distinct()


def distinct_staged(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: df.distinct() for t, df in staged.items()}


def feed_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """All key and length violations of all staged tables of all feeds."""
    d = distinct_staged(staged)
    parts = [table_violations(d[t], t) for t in SCHEDULE_TABLES if t in d]
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS)


def table_checks(staged: dict[str, DataFrame], violations: DataFrame | None = None) -> DataFrame:
    """Per feed and staged table: distinct rows, distinct non-null keys, failed flag.

    The per-key counts serve both the duplicate-key rule and the key count.
    Pass ``violations`` when they are already computed (for example stored).
    """
    d = distinct_staged(staged)
    parts = []
    for t in SCHEDULE_TABLES:
        if t not in d:
            continue
        per_key = keyed_counts(d[t], t)
        rows = d[t].groupBy("feed_id").agg(F.count(F.lit(1)).alias("staged_rows"))
        keyed = per_key.groupBy("feed_id").agg(F.count(F.lit(1)).alias("staged_keys"))
        found = (violations.filter(F.col("table_name") == t) if violations is not None
                 else table_violations(d[t], t, per_key))
        bad = found.select("feed_id").distinct().withColumn("failed", F.lit(True))
        parts.append(
            rows.join(keyed, "feed_id", "left").join(bad, "feed_id", "left")
            .select("feed_id", F.lit(t).alias("table_name"), "staged_rows",
                    F.coalesce("staged_keys", F.lit(0)).cast("bigint").alias("staged_keys"),
                    F.coalesce("failed", F.lit(False)).alias("failed"))
        )
    return reduce(DataFrame.unionByName, parts)


def feed_status(checks: DataFrame) -> DataFrame:
    """Per feed: tables staged, rows staged, tables failed."""
    return checks.groupBy("feed_id").agg(
        F.count(F.lit(1)).cast("int").alias("tables_staged"),
        F.sum("staged_rows").alias("rows_staged"),
        F.count_if("failed").cast("int").alias("tables_failed"),
    )


def feed_load_report(registry: DataFrame, checks: DataFrame) -> DataFrame:
    """Per registered feed: staged tables and rows, failed tables and status."""
    per = feed_status(checks)
    out = registry.select("feed_id").join(per, "feed_id", "left").select(
        "feed_id",
        F.coalesce("tables_staged", F.lit(0)).cast("int").alias("tables_staged"),
        F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"),
        F.coalesce("tables_failed", F.lit(0)).cast("int").alias("tables_failed"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("tables_staged") == 0, "empty").when(F.col("tables_failed") == 0, "ok").otherwise("failed"),
    )


def pending_feeds(registry: DataFrame) -> DataFrame:
    """Registered feeds still waiting to be loaded (consumed is false)."""
    return registry.filter(F.col("consumed") == F.lit(False)).select("feed_id", "version", "date", "link")


def feed_apply_order(registry: DataFrame) -> DataFrame:
    """Pending feeds numbered from 1 by date, version, feed_id.

    The registry holds one row per feed, so this single-partition window
    works on a table of bounded size.
    """
    from pyspark.sql import Window

    w = Window.orderBy("date", "version", "feed_id")
    return pending_feeds(registry).select("feed_id", F.row_number().over(w).cast("int").alias("position"))


def register_feeds(registry: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add found feeds whose (version, date) is new, as pending.

    ``found`` has version, date and link.  Returns (added entries, new
    registry).  New feed ids continue after the largest existing id, in
    (date, version) order; each new pair is added once.
    """
    from pyspark.sql import Window

    known = registry.select("version", "date")
    new_pairs = (
        found.join(known, ["version", "date"], "left_anti")
        .groupBy("version", "date")
        .agg(F.min("link").alias("link"))
    )
    # Registry-sized: one window over existing ids and new pairs together.
    both = registry.select(
        "feed_id", "version", "date", "link", F.lit(False).alias("is_new")
    ).unionByName(new_pairs.select(
        F.lit(None).cast("bigint").alias("feed_id"), "version", "date", "link", F.lit(True).alias("is_new")
    ))
    everything = Window.partitionBy()
    by_pair = Window.partitionBy("is_new").orderBy("date", "version")
    numbered = both.select(
        "version", "date", "link", "is_new",
        (F.coalesce(F.max("feed_id").over(everything), F.lit(0)) + F.row_number().over(by_pair)).alias("new_id"),
    )
    added = numbered.filter("is_new").select(
        "version", "date", F.col("new_id").alias("feed_id"), "link", F.lit(False).alias("consumed")
    )
    new_registry = registry.unionByName(
        added.select("feed_id", "version", "date", "link", F.lit(b"").cast("binary").alias("file"), "consumed")
    )
    return added, new_registry


def feed_passes(checks: DataFrame) -> DataFrame:
    """Feeds that stage at least one row and fail no table."""
    return (
        feed_status(checks)
        .filter((F.col("tables_staged") > 0) & (F.col("tables_failed") == 0))
        .select("feed_id", F.lit(True).alias("ok"))
    )


def mark_feeds_consumed(registry: DataFrame, checks: DataFrame) -> DataFrame:
    """Registry with consumed set on pending feeds whose every staged table passed."""
    ok = feed_passes(checks)
    return registry.join(ok, "feed_id", "left").select(
        *[c for c in registry.columns if c != "consumed"],
        F.when((F.col("consumed") == F.lit(False)) & F.col("ok").isNotNull(), F.lit(True))
        .otherwise(F.col("consumed")).alias("consumed"),
    ).select(*registry.columns)


def next_merges(registry: DataFrame, checks: DataFrame, merged: DataFrame | None = None, load: int = 1) -> DataFrame:
    """All merges up to and with this load: (feed_id, table_name, load).

    A load merges each staged table of a pending feed that passed validation,
    unless an earlier load did; ``merged`` holds the merges of earlier loads.
    """
    passing = checks.filter(~F.col("failed")).join(pending_feeds(registry), "feed_id", "left_semi").select("feed_id", "table_name")
    if merged is None:
        return passing.withColumn("load", F.lit(load))
    new = passing.join(merged, ["feed_id", "table_name"], "left_anti").withColumn("load", F.lit(load))
    return merged.select(*new.columns).unionByName(new)


def load_precedence(registry: DataFrame, merges: DataFrame, table: str, since: int = 0) -> DataFrame:
    """Feeds that shape a table, with their precedence: a later one replaces an earlier one's rows key by key.

    Feeds that came loaded are first, then what each load merged; within
    each, by date, version and feed_id.  ``since`` leaves out loads before it.
    """
    of_table = merges.filter(F.col("table_name") == table).select("feed_id", "load")
    load = F.coalesce("load", F.when(F.col("consumed") == F.lit(True), 0))
    return registry.join(of_table, "feed_id", "left").filter(load >= since).select(
        "feed_id", F.struct(load.alias("load"), "date", "version", "feed_id").alias("precedence")
    )


def schedule_load(staged: dict[str, DataFrame], registry: DataFrame, checks: DataFrame, violations: DataFrame,
                  merges: DataFrame, load: int = 1, current: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Apply pending feeds onto the loaded schedule.

    Returns the new tables (by name), plus ``report`` (one row per pending
    feed and staged table), ``registry`` (ok feeds marked consumed) and
    ``quarantine`` (violations of pending feeds).  ``checks`` and
    ``violations`` are those of the pending feeds, ``merges`` comes from
    :func:`next_merges`; pass them stored, since every output depends on them.

    With ``current`` tables, only what this load merges is read from the
    staged rows and upserted onto them; without, the tables are built from
    the staged rows of all feeds that shape them.

    Each table's feed precedence has at most one row per registered feed,
    so one count of the registry bounds all seven broadcasts.
    """
    bounded = is_small(registry)

    def table(t: str) -> DataFrame:
        order = load_precedence(registry, merges, t, since=load if current else 0)
        new = current_table(staged[t], t, F.broadcast(order) if bounded else order, size_checked=True)
        if not current:
            return new
        return merge_keyed(current[t], new, list(SCHEDULE_KEYS[t])).select(*new.columns)

    out = {t: table(t) for t in staged}
    out["report"] = checks.join(pending_feeds(registry), "feed_id", "left_semi").select(
        "feed_id", "table_name", "staged_rows",
        F.when(F.col("failed"), F.lit(0).cast("bigint")).otherwise(F.col("staged_keys")).alias("upserted_rows"),
        F.when(F.col("failed"), "failed").otherwise("ok").alias("status"),
    )
    out["registry"] = mark_feeds_consumed(registry, checks)
    out["quarantine"] = violations
    return out


def merge_keyed(target: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: staged rows replace target rows key by key, nulls included.

    Adds ``from_staged``.  Target rows without a staged key stay.
    """
    kept = target.join(staged.select(*keys), keys, "left_anti").withColumn("from_staged", F.lit(False))
    return kept.unionByName(staged.withColumn("from_staged", F.lit(True)))


def staged_pending_rows(staged: DataFrame, registry: DataFrame, table: str) -> DataFrame:
    """Distinct staged rows of pending feeds, without feed_id, one row per key.

    Rows with a null key are left out, and so are keys with two or more
    different rows across the pending feeds.
    """
    keys = list(SCHEDULE_KEYS[table])
    cols = SCHEDULE_COLUMNS[table].names
    pend = registry.filter(F.col("consumed") == F.lit(False)).select("feed_id")
    rows = staged.join(small_side(pend), "feed_id", "left_semi").filter(keys_present(keys)).select(*cols).distinct()
    single = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 1).drop("n")
    return rows.join(single, keys, "left_semi")


def merge_feed_table(staged: DataFrame, registry: DataFrame, table: str = "stops") -> DataFrame:
    """Upsert staged rows of pending feeds into the loaded table."""
    keys = list(SCHEDULE_KEYS[table])
    cols = SCHEDULE_COLUMNS[table].names
    target = current_table(staged, table, feed_precedence(registry, consumed=True)).select(*cols)
    return merge_keyed(target, staged_pending_rows(staged, registry, table), keys)


def feed_table_changes(staged: DataFrame, registry: DataFrame, table: str = "trips") -> DataFrame:
    """Classify each key a pending feed stages against the loaded table."""
    keys = list(SCHEDULE_KEYS[table])
    cols = SCHEDULE_COLUMNS[table].names
    values = [c for c in cols if c not in keys]
    loaded = current_table(staged, table, feed_precedence(registry, consumed=True)).select(
        *keys, F.struct(*values).alias("loaded")
    )
    pend = registry.filter(F.col("consumed") == F.lit(False)).select("feed_id")
    rows = staged.join(small_side(pend), "feed_id", "left_semi").filter(keys_present(keys))
    per = rows.groupBy("feed_id", *keys).agg(
        F.min(F.struct(*values)).alias("lo"), F.max(F.struct(*values)).alias("hi")
    )
    j = per.join(loaded, keys, "left")
    change = (
        F.when(~F.col("lo").eqNullSafe(F.col("hi")), "conflict")
        .when(F.col("loaded").isNull(), "added")
        .when(~F.col("lo").eqNullSafe(F.col("loaded")), "changed")
        .otherwise("same")
    )
    return j.select("feed_id", *keys, change.alias("change"))


def feed_diff_summary(staged: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Per pending feed and table it stages: keys to add, to change, unchanged, and in conflict within the feed."""
    pending = small_side(registry.filter(F.col("consumed") == F.lit(False)).select("feed_id"))
    classes = {"added": "added", "changed": "changed", "unchanged": "same", "conflicting": "conflict"}
    parts = []
    for table, rows in staged.items():
        counts = feed_table_changes(rows, registry, table).groupBy("feed_id").agg(
            *[F.count_if(F.col("change") == c).alias(name) for name, c in classes.items()]
        )
        staging = rows.select("feed_id").join(pending, "feed_id", "left_semi").distinct()
        parts.append(staging.join(counts, "feed_id", "left").select(
            "feed_id", F.lit(table).alias("table_name"), *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in classes]
        ))
    return reduce(DataFrame.unionByName, parts)
