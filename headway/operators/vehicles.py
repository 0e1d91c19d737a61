"""Vehicle flow: typed reports, latest report per poll, cadence and writes.

A vehicle poll asks for one vehicle; the answer can hold several reports.
The report with the latest message time stands for the answer.  Each
vehicle reports at its own cadence (the largest recent gap between its
reports); a report is taken only when it comes at least one cadence after
the previous accepted one.  Accepted reports update the vehicle table, and
every update leaves before and after images in the history.

Report order is (fetched_at, response_id) unless a caller passes another
order (streams use landing order, response_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.ids import all_digits, normalize_id, normalize_trimmed, trimmed
from headway.functions.once import evaluated_once
from headway.functions.time import local_date, report_instant
from headway.operators import kernels, ordered
from headway.operators._util import ship_by_value
from headway.operators.kernels import DEFAULT_CADENCE_S, HISTORY

REPORT_ORDER = ["fetched_at", "response_id"]
VEHICLE_COLUMNS = ["number", "driver", "latitude", "longitude", "adherence", "last_message", "route", "updated_on"]
REPORT_COLUMNS = [
    "response_id", "pos", "poll_id", "attempt", "fetched_at", "vehicle", "trip_id", "driver", "latitude",
    "longitude", "adherence", "last_message_at", "route", "headsign",
]


def report_times(scan: DataFrame) -> DataFrame:
    return scan.select("response_id", "pos", "last_message", report_instant("last_message").alias("last_message_at"))


def valid_trip_reports(scan: DataFrame) -> DataFrame:
    """Typed reports whose trip text, trimmed, is all digits."""
    t = trimmed("trip")
    return scan.filter(F.coalesce(all_digits(t), F.lit(False))).select(
        "response_id", "pos", "poll_id", "attempt", "fetched_at",
        normalize_id("number").alias("vehicle"),
        t.try_cast("bigint").alias("trip_id"),
        F.col("driver").try_cast("bigint").alias("driver"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("adherence").try_cast("double").alias("adherence"),
        report_instant("last_message").alias("last_message_at"),
        normalize_id("route_short_name").alias("route"),
        "headsign",
    )


def latest_report(valid: DataFrame) -> DataFrame:
    """Per response, the valid report with the latest message time.

    A null time loses to any other; ties go to the lowest position.  Copies
    of a response collapse here as well, since they hold the same reports.
    """
    rank = F.struct(F.col("last_message_at").isNotNull(), F.col("last_message_at"), -F.col("pos"))
    body = F.struct(*[c for c in REPORT_COLUMNS if c != "response_id"])
    return valid.groupBy("response_id").agg(F.max_by(body, rank).alias("r")).select(
        "response_id", *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS if c != "response_id"]
    )


def latest_in_document(vehicles: Column) -> Column:
    """The latest valid report of one response, picked inside its parsed array.

    Works row by row (no grouping), so streams can use it without state.
    Valid reports have an all-digit trip; the latest has the greatest
    message time, a null time losing to any other, and ties go to the
    lowest position.  Null when none is valid.  Lambda bodies get no common
    subexpression elimination, so a first pass trims each child's texts and
    tokenizes its time, and a second reads them.
    """
    from headway.functions.time import REPORT_PATTERN, instant_from_tokens, local_tokens

    first = F.transform(vehicles, lambda v, i: F.struct(
        v.alias("v"), (i + 1).alias("pos"), trimmed(v["trip"]).alias("trip"),
        trimmed(v["number"]).alias("number"), trimmed(v["route_short_name"]).alias("route"),
        local_tokens(v["last_message"]).alias("tk"), v["last_message"].rlike(REPORT_PATTERN).alias("ok"),
    ))

    def typed(x):
        v = x["v"]
        return F.struct(  # compared field by field, null below any value
            instant_from_tokens(x["tk"], x["ok"], True).alias("last_message_at"), (-x["pos"]).alias("neg_pos"),
            x["trip"].try_cast("bigint").alias("trip_id"),
            normalize_trimmed(x["number"]).alias("vehicle"),
            v["driver"].try_cast("bigint").alias("driver"),
            v["latitude"].try_cast("double").alias("latitude"),
            v["longitude"].try_cast("double").alias("longitude"),
            v["adherence"].try_cast("double").alias("adherence"),
            normalize_trimmed(x["route"]).alias("route"),
            v["headsign"].alias("headsign"),
        )

    return F.array_max(F.transform(F.filter(first, lambda x: F.coalesce(all_digits(x["trip"]), F.lit(False))), typed))


def vehicle_documents(parsed: DataFrame) -> DataFrame:
    """Parsed vehicle responses reduced to envelope, status and latest report ``r``.

    One row per landed row (copies kept); the XML array is dropped, so what
    follows (removing copies, storing) moves narrow rows only.
    """
    readable = F.col("status").isin("ok", "empty", "no_valid_trip")
    return parsed.select(
        "response_id", "kind", "request_key", "sweep_id", "poll_id", "attempt", "fetched_at", "status", "children",
        evaluated_once(F.when(readable, latest_in_document(F.col("vehicle")))).alias("r"),
    )


def reports_of_documents(docs: DataFrame) -> DataFrame:
    """Latest reports, in report columns, of :func:`vehicle_documents` rows."""
    return docs.filter(F.col("r").isNotNull()).select(
        "response_id", (-F.col("r.neg_pos")).cast("int").alias("pos"), "poll_id", "attempt", "fetched_at",
        *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS[5:]],
    )


def latest_reports_from_documents(parsed: DataFrame) -> DataFrame:
    """One latest valid report per parsed vehicle response row (copies kept)."""
    readable = parsed.filter(F.col("status").isin("ok", "empty", "no_valid_trip"))
    r = readable.select(
        "response_id", "poll_id", "attempt", "fetched_at", evaluated_once(latest_in_document(F.col("vehicle"))).alias("r")
    ).filter(F.col("r").isNotNull())
    return r.select(
        "response_id", (-F.col("r.neg_pos")).cast("int").alias("pos"), "poll_id", "attempt", "fetched_at",
        *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS[5:]],
    )


def timed_reports(latest: DataFrame) -> DataFrame:
    """Latest reports that carry a message time."""
    return latest.filter(F.col("last_message_at").isNotNull())


def _seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / 1_000_000)


def recent_reports(latest: DataFrame, n: int = HISTORY, order: list[str] | None = None) -> DataFrame:
    """The last ``n`` timed reports of each vehicle; rank 1 is the most recent."""
    order = order or REPORT_ORDER
    w = Window.partitionBy("vehicle").orderBy(*[F.col(c).desc() for c in order])
    r = timed_reports(latest).withColumn("rank", F.row_number().over(w))
    return r.filter(F.col("rank") <= n).select("vehicle", F.col("rank").cast("int"), "response_id", "last_message_at")


def report_cadence(latest: DataFrame, order: list[str] | None = None,
                   target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Cadence after every report: the largest gap among the last ten times.

    Nine gaps at most, floored at 0; 15 s with fewer than two times.  Each
    row carries its nine preceding times (split-by-range windows, so a hot
    vehicle spreads over many tasks) and the gaps are computed on that
    short array.
    """
    order = order or REPORT_ORDER
    t = timed_reports(latest).withColumn("_s", _seconds("last_message_at"))
    p = ordered.preceding_values(t, "vehicle", order[0], order, "_s", HISTORY - 1, target_rows)
    times = F.concat(F.col("_prev"), F.array(F.col("_s")))
    gaps = F.transform(F.sequence(F.lit(2), F.greatest(F.size(times), F.lit(2))),
                       lambda i: F.element_at(times, i) - F.element_at(times, i - 1))
    largest = F.when(F.size(times) < 2, F.lit(None)).otherwise(F.array_max(gaps))
    return p.select(
        "vehicle", "response_id", "last_message_at",
        F.when(largest.isNull(), F.lit(DEFAULT_CADENCE_S)).otherwise(F.greatest(largest, F.lit(0))).cast("bigint").alias("cadence_s"),
    )


def report_gaps(latest: DataFrame, order: list[str] | None = None,
                target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Gap in seconds between each timed report and the vehicle's previous one."""
    order = order or REPORT_ORDER
    t = timed_reports(latest).withColumn("_s", _seconds("last_message_at"))
    p = ordered.preceding_values(t, "vehicle", order[0], order, "_s", 1, target_rows)
    return p.filter(F.size("_prev") == 1).select("vehicle", (F.col("_s") - F.col("_prev")[0]).alias("gap"))


def report_gap_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each vehicle's report gaps."""
    g = report_gaps(latest)
    q = F.percentile_approx(F.col("gap").cast("double"), [0.5, 0.9], accuracy)
    return g.groupBy("vehicle").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "vehicle", "gaps", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s")
    )


def vehicle_thresholds(vehicle_info: DataFrame, cadence_s: int = DEFAULT_CADENCE_S) -> DataFrame:
    """Per stored vehicle: last message plus cadence, the earliest fresh time."""
    return vehicle_info.filter(F.col("last_message").isNotNull()).select(
        normalize_id("number").alias("vehicle"),
        F.timestamp_add("SECOND", F.lit(cadence_s), F.col("last_message")).alias("threshold"),
    )


def fresh_reports(latest: DataFrame, vehicle_info: DataFrame, cadence_s: int = DEFAULT_CADENCE_S) -> DataFrame:
    """Reports not older than their vehicle's stored message plus cadence."""
    th = vehicle_thresholds(vehicle_info, cadence_s)
    j = latest.select("response_id", "vehicle", "last_message_at").join(th, "vehicle", "left")
    keep = F.col("threshold").isNull() | (F.col("last_message_at") >= F.col("threshold"))
    return j.filter(keep).select("response_id", "vehicle", "last_message_at")


_GATE_SCHEMA = T.StructType([
    T.StructField("vehicle", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("_t", T.LongType()),
    T.StructField("_f", T.LongType()),
    T.StructField("cadence_s", T.LongType()),
])


def rising_reports(reports: DataFrame, order: list[str], target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Reports whose time, in whole seconds, is later than that of every earlier report of their vehicle.

    The gate accepts no other: accepted times lie at least the default cadence
    apart, so the earliest acceptable time only rises.  What is left has at
    most one row per vehicle and second, however many rows landed.
    """
    timed = reports.withColumn("_s", _seconds("last_message_at"))
    seen = ordered.running_max_before(timed, "vehicle", order[0], order, "_s", target_rows)
    return seen.filter(F.col("_max_before").isNull() | (F.col("_s") > F.col("_max_before"))).drop("_s", "_max_before")


def gate_memory(gate: DataFrame, memory: DataFrame | None = None) -> DataFrame:
    """(vehicle, times, cadence_s): what the gate must remember to go on later.

    ``gate`` are the reports accepted since ``memory``.  They lie at least a
    cadence apart, so a vehicle has a few thousand a day at most.
    """
    new = gate.select("vehicle", F.array(_seconds("last_message_at")).alias("times"), "cadence_s")
    rows = new if memory is None else new.unionByName(memory)
    times = F.array_sort(F.flatten(F.collect_list("times")))
    kept = rows.groupBy("vehicle").agg(times.alias("times"), F.max_by("cadence_s", F.array_max("times")).alias("cadence_s"))
    return kept.withColumn("times", F.slice("times", F.greatest(F.size("times") - HISTORY + 1, F.lit(1)), HISTORY))


def vehicle_cadence_gate(latest: DataFrame, order: list[str] | None = None,
                         target_rows: int | None = ordered.DEFAULT_TARGET_ROWS, memory: DataFrame | None = None) -> DataFrame:
    """Replay the per-vehicle cadence gate over timed reports.

    The gate is recursive (acceptance depends on the cadence, which depends
    on what was accepted), so no window expresses it.  Windows first leave
    out what it can never accept (:func:`rising_reports`).  The rest is hashed by
    vehicle, sorted by (vehicle, order) inside each partition and streamed
    through a vectorized Python iterator; only the current vehicle's last
    ten accepted times are held in memory, and rows carry their own times
    through so nothing is joined back afterwards.  With ``memory`` (from
    :func:`gate_memory`) the gate goes on from an earlier run.  Without
    ``target_rows`` all reports are sorted, as fits those of a single day.
    """
    order = order or REPORT_ORDER
    t = timed_reports(latest).select(
        "vehicle", "response_id", "fetched_at", "last_message_at",
        F.unix_micros("last_message_at").alias("_t"), F.unix_micros("fetched_at").alias("_f"),
    )
    rows, carried = rising_reports(t, order, target_rows) if target_rows else t, []
    if memory is not None:
        # Without order values, a vehicle's memory sorts before its reports.
        carried = ["_times", "_cadence"]
        rows = rows.unionByName(memory.select(
            "vehicle", F.lit(0).alias("_t"), F.lit(0).alias("_f"), F.col("times").alias("_times"), F.col("cadence_s").alias("_cadence")
        ), allowMissingColumns=True)
    sorted_rows = rows.repartition("vehicle").sortWithinPartitions("vehicle", *[F.col(c).asc_nulls_first() for c in order])
    ship_by_value(kernels)
    response = F.coalesce("response_id", F.lit(-1)).alias("response_id")
    acc = sorted_rows.select("vehicle", response, "_t", "_f", *carried).mapInPandas(kernels.gate_batches, _GATE_SCHEMA)
    at = F.timestamp_micros("_t")
    return acc.select(
        "vehicle", "response_id", at.alias("last_message_at"), "cadence_s",
        F.timestamp_add("SECOND", F.col("cadence_s"), at).alias("due_at"),
        F.timestamp_micros("_f").alias("fetched_at"),
    )


def vehicles_due(roster: DataFrame, gate: DataFrame, as_of: Column) -> DataFrame:
    """Roster vehicles never accepted, or whose last due time passed before ``as_of``."""
    seen = gate.filter(F.col("fetched_at") <= as_of).groupBy("vehicle").agg(
        F.max_by("due_at", F.struct("fetched_at", "response_id")).alias("due_at")
    )
    r = roster.filter(F.col("vehicle_number").isNotNull()).select(F.col("vehicle_number").alias("vehicle"))
    j = r.join(seen, "vehicle", "left")
    return j.filter(F.col("due_at").isNull() | (as_of > F.col("due_at"))).select("vehicle", "due_at")


def vehicle_tracks(latest: DataFrame, gate: DataFrame, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Accepted reports per vehicle and local day, numbered in time order."""
    acc = latest.join(gate.select("response_id"), "response_id", "left_semi")
    d = acc.withColumn("local_date", local_date(F.col("last_message_at"))).withColumn(
        "_day_key", F.struct("vehicle", "local_date")
    )
    n = ordered.running_position(d, "_day_key", "last_message_at", ["last_message_at", "response_id"], target_rows)
    return n.select(
        "vehicle", "local_date", F.col("_pos").cast("int").alias("seq"), "response_id",
        "last_message_at", "latitude", "longitude", "trip_id",
    )


def daily_fleet_summary(latest: DataFrame) -> DataFrame:
    """Per local day of fetch: vehicles, reports, trips and mean adherence."""
    d = latest.withColumn("date", local_date(F.col("fetched_at")))
    return d.groupBy("date").agg(
        F.count_distinct("vehicle").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("trip_id").alias("trips"),
        F.avg("adherence").alias("mean_adherence"),
    )


def approx_daily_active_vehicles(latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting vehicles per local day."""
    d = latest.withColumn("date", local_date(F.col("fetched_at")))
    return d.groupBy("date").agg(F.approx_count_distinct("vehicle", rsd).cast("double").alias("vehicles_est"))


def normalized_vehicle_info(vehicle_info: DataFrame) -> DataFrame:
    return vehicle_info.select(normalize_id("number").alias("number"), *VEHICLE_COLUMNS[1:])


def write_rows(writes: DataFrame) -> DataFrame:
    """Vehicle-table rows that the writes carry: one per write, in table columns."""
    return writes.select(
        F.col("vehicle").alias("number"), "driver", "latitude", "longitude", "adherence",
        F.col("last_message_at").alias("last_message"), "route", F.col("fetched_at").alias("updated_on"),
        "response_id", "fetched_at",
    )


def upsert_vehicle_positions(vehicle_info: DataFrame, writes: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Last write wins per normalized vehicle number, whatever its message time."""
    order = order or REPORT_ORDER
    w = write_rows(writes)
    last = w.groupBy("number").agg(F.max_by(F.struct(*VEHICLE_COLUMNS[1:]), F.struct(*order)).alias("r")).select(
        "number", *[F.col(f"r.{c}").alias(c) for c in VEHICLE_COLUMNS[1:]]
    )
    target = normalized_vehicle_info(vehicle_info)
    kept = target.join(last.select("number"), target["number"].eqNullSafe(last["number"]), "left_anti")
    return kept.unionByName(last)


def vehicle_audit(vehicle_info: DataFrame, writes: DataFrame, order: list[str] | None = None,
                  target_rows: int | None = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Before and after images of every write, numbered per vehicle.

    A vehicle's first write is an INSERT when the table had no row for it;
    every other write gives UPDATE_OLD (the row before) and UPDATE_NEW.
    When the table carries ``entry_count`` (images already logged per
    vehicle), numbering continues after it.  Each write finds the write
    before it and its position through split-by-range windows, so a hot
    vehicle does not end up in one task; without ``target_rows`` through plain
    windows, as fits the writes of a single day.
    """
    order = order or REPORT_ORDER
    row = F.struct(*VEHICLE_COLUMNS[1:])
    offset = F.col("entry_count") if "entry_count" in vehicle_info.columns else F.lit(0)
    target = vehicle_info.select(
        F.struct(normalize_id("number").alias("number")).alias("_key"), row.alias("_old"), offset.cast("bigint").alias("_base")
    )
    w = write_rows(writes).select("number", *order, row.alias("row"), F.col("fetched_at").alias("log_time"))
    if target_rows:
        p = ordered.preceding_values(w, "number", order[0], order, "row", 1, target_rows, with_position=True)
    else:
        by_vehicle = Window.partitionBy("number").orderBy(*order)
        p = w.withColumn("_prev", F.collect_list("row").over(by_vehicle.rowsBetween(-1, -1))).withColumn("_pos", F.row_number().over(by_vehicle))
    j = p.withColumn("_key", F.struct("number")).join(target, "_key", "left")
    has_target = F.col("_old").isNotNull()
    k = F.col("_pos")
    base = F.coalesce(F.col("_base"), F.lit(0))
    prev = F.when(F.size("_prev") == 1, F.col("_prev")[0]).otherwise(F.col("_old"))
    images = F.when(
        prev.isNull(),
        F.array(F.struct(F.lit("INSERT").alias("action"), F.col("row").alias("img"), (base + 1).alias("entry_no"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("UPDATE_OLD").alias("action"), prev.alias("img"),
                     (base + F.when(has_target, 2 * k - 1).otherwise(2 * k - 2)).alias("entry_no")),
            F.struct(F.lit("UPDATE_NEW").alias("action"), F.col("row").alias("img"),
                     (base + F.when(has_target, 2 * k).otherwise(2 * k - 1)).alias("entry_no")),
        )
    )
    e = j.select("number", "log_time", F.explode(images).alias("i"))
    return e.select(
        "number", F.col("i.entry_no").cast("bigint").alias("entry_no"), F.col("i.action").alias("action"),
        *[F.col(f"i.img.{c}").alias(c) for c in VEHICLE_COLUMNS[1:]], "log_time",
    )


def vehicle_state_from_audit(vehicle_info: DataFrame, audit: DataFrame) -> DataFrame:
    """The vehicle table rebuilt from its history and the prior state."""
    last = (
        audit.filter(F.col("action").isin("INSERT", "UPDATE_NEW"))
        .groupBy("number")
        .agg(F.max_by(F.struct(*VEHICLE_COLUMNS[1:]), "entry_no").alias("r"))
        .select("number", *[F.col(f"r.{c}").alias(c) for c in VEHICLE_COLUMNS[1:]])
    )
    target = normalized_vehicle_info(vehicle_info)
    kept = target.join(last.select("number"), target["number"].eqNullSafe(last["number"]), "left_anti")
    return kept.unionByName(last)


def poll_outcomes(docs: DataFrame) -> DataFrame:
    """Per poll: attempts taken and outcome 'accepted', 'rejected' or 'exhausted'.

    ``docs`` are distinct rows of :func:`vehicle_documents`.  An 'ok'
    attempt is fresh when its report time is later than every report time of
    the vehicle's earlier polls.  Responses without a poll id belong to no
    poll and are left out.
    """
    a = docs.filter(F.col("poll_id").isNotNull()).select(
        "poll_id", "attempt", "fetched_at", "status", F.col("r.last_message_at").alias("t"),
        normalize_id("request_key").alias("vehicle"),
    ).withColumn("poll", F.struct("vehicle", "poll_id"))
    polls = a.groupBy("poll").agg(
        F.min_by("fetched_at", F.struct("attempt", "fetched_at")).alias("first_at"),
        F.max(F.when(F.col("status") == "ok", F.col("t"))).alias("poll_max"),
    )
    polls = polls.select("poll", "poll.*", "first_at", "poll_max")
    polls = ordered.running_max_before(polls, "vehicle", "first_at", ["first_at", "poll_id"], "poll_max").select(
        "poll", F.col("_max_before").alias("prev_max")
    )
    b = a.join(polls, "poll")
    fresh = (F.col("status") == "ok") & (F.col("prev_max").isNull() | (F.col("t") > F.col("prev_max")))
    ends = fresh | F.col("status").isin("error", "empty", "no_valid_trip")
    label = F.when(fresh, "accepted").otherwise("rejected")
    per = b.groupBy("poll").agg(
        F.min(F.when(ends, F.struct(F.col("attempt").alias("a"), label.alias("o")))).alias("end"),
        F.collect_list("attempt").alias("tries"),
    )
    return per.select(
        "poll.poll_id", "poll.vehicle",
        F.when(F.col("end").isNull(), F.size("tries"))
        .otherwise(F.size(F.filter("tries", lambda x: x <= F.col("end.a")))).cast("int").alias("attempts"),
        F.coalesce(F.col("end.o"), F.lit("exhausted")).alias("outcome"),
    )
