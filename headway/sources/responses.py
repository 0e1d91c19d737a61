"""Landed service responses: status labels and XML scans.

A landed response is one HTTP answer of the arrivals service (one stop) or
the vehicle service (one poll attempt), kept with its fetch time.  Bodies are
parsed inside the JVM with ``from_xml`` against a declared schema where every
leaf is text; the root element is checked separately because ``from_xml``
does not look at it.

Rows that landed twice carry the same response_id and are exact copies.
Scans parse every row where it lies and remove copies only after the bodies
have been reduced to the narrow columns a result needs, so no XML text is
ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.ids import all_digits, trimmed
from headway.functions.once import evaluated_once
from headway.sources.schemas import ARRIVAL_LEAVES, VEHICLE_LEAVES

_S = T.StringType()


def _leaves(names: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(n, _S, True) for n in names])


def _arrivals_body(leaves: tuple[str, ...]) -> T.StructType:
    return T.StructType([
        T.StructField("stop", _S), T.StructField("timestamp", _S), T.StructField("errorMessage", _S),
        T.StructField("arrival", T.ArrayType(_leaves(leaves))), T.StructField("_corrupt_record", _S),
    ])


VEHICLES_BODY = T.StructType([
    T.StructField("timestamp", _S), T.StructField("errorMessage", _S),
    T.StructField("vehicle", T.ArrayType(_leaves(VEHICLE_LEAVES))), T.StructField("_corrupt_record", _S),
])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

ROOTS = {"arrivals": "stopTimes", "vehicle": "vehicles"}
# What may stand around the root element: declarations, comments, a document type.
_AROUND = r"(?:\s+|<\?[^>]*\?>|<!--(?:(?!-->)[\s\S])*-->|<!DOCTYPE[^>]*>)*"
_ROOT_RE = rf"^{_AROUND}<([A-Za-z_][A-Za-z0-9._:-]*)"

STATUSES = ("ok", "empty", "error", "no_valid_trip", "malformed", "no_body")
ENVELOPE = ["response_id", "kind", "request_key", "sweep_id", "poll_id", "attempt", "fetched_at"]


def _status(kind: str, doc: Column, children: Column, body: Column) -> Column:
    # Most bodies begin and end with the plain tags; only others need the patterns.
    begun = body.startswith(f"<{ROOTS[kind]}>") | (F.regexp_extract(body, _ROOT_RE, 1) == F.lit(ROOTS[kind]))
    ended = body.endswith(f"</{ROOTS[kind]}>") | body.rlike(rf"(?:</{ROOTS[kind]}\s*>|/>){_AROUND}$")
    malformed = doc["_corrupt_record"].isNotNull() | ~begun | ~ended
    n = F.coalesce(F.size(children), F.lit(0))
    s = (
        F.when(body.isNull(), "no_body")
        .when(malformed, "malformed")
        .when(doc["errorMessage"].isNotNull(), "error")
        .when(n <= 0, "empty")
    )
    if kind == "vehicle":
        s = s.when(~F.exists(children, lambda c: F.coalesce(all_digits(trimmed(c["trip"])), F.lit(False))), "no_valid_trip")
    return s.otherwise("ok")


def parse_arrivals(responses: DataFrame, leaves: tuple[str, ...] = ARRIVAL_LEAVES) -> DataFrame:
    """Arrivals responses with ``status``, ``children``, ``stop`` and the ``arrival`` array, whose elements have ``leaves``."""
    r = responses.filter(F.col("kind") == "arrivals")
    doc = F.from_xml(F.col("body"), _arrivals_body(leaves), XML_OPTIONS)
    p = r.select(*ENVELOPE, "body", evaluated_once(doc).alias("doc"))
    status = _status("arrivals", F.col("doc"), F.col("doc.arrival"), F.col("body"))
    p = p.select(*ENVELOPE, "doc", evaluated_once(status).alias("status"))
    good = F.col("status").isin("ok", "empty", "error")
    return p.select(
        *ENVELOPE, "status",
        F.when(good, F.coalesce(F.size("doc.arrival"), F.lit(0))).otherwise(0).cast("int").alias("children"),
        F.col("doc.stop").alias("stop"),
        F.when(good, F.col("doc.arrival")).alias("arrival"),
    )


def parse_vehicles(responses: DataFrame) -> DataFrame:
    """Vehicle responses with ``status``, ``children`` and the ``vehicle`` array."""
    r = responses.filter(F.col("kind") == "vehicle")
    doc = F.from_xml(F.col("body"), VEHICLES_BODY, XML_OPTIONS)
    p = r.select(*ENVELOPE, "body", evaluated_once(doc).alias("doc"))
    status = _status("vehicle", F.col("doc"), F.col("doc.vehicle"), F.col("body"))
    p = p.select(*ENVELOPE, "doc", evaluated_once(status).alias("status"))
    good = F.col("status").isin("ok", "empty", "error", "no_valid_trip")
    return p.select(
        *ENVELOPE, "status",
        F.when(good, F.coalesce(F.size("doc.vehicle"), F.lit(0))).otherwise(0).cast("int").alias("children"),
        F.when(good, F.col("doc.vehicle")).alias("vehicle"),
    )


def response_status(responses: DataFrame) -> DataFrame:
    """One row per distinct response: kind, status and number of children.

    Kinds other than arrivals and vehicle are labelled by their body only
    ('no_body' or 'malformed').
    """
    narrow = ENVELOPE + ["status", "children"]
    a = parse_arrivals(responses).select(*narrow)
    v = parse_vehicles(responses).select(*narrow)
    other = responses.filter(~F.col("kind").isin("arrivals", "vehicle") | F.col("kind").isNull()).select(
        *ENVELOPE,
        F.when(F.col("body").isNull(), "no_body").otherwise("malformed").alias("status"),
        F.lit(0).alias("children"),
    )
    return a.unionByName(v).unionByName(other).dropDuplicates(["response_id"])


_ARRIVAL_OUT = {
    "id": "id", "trip": "trip", "route": "route", "headsign": "headsign", "vehicle": "vehicle",
    "direction": "direction", "stopTime": "stop_time", "date": "date", "estimated": "estimated",
    "longitude": "longitude", "latitude": "latitude", "shape": "shape", "canceled": "canceled",
}


def explode_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per arrival child of parsed readable arrivals responses (from :func:`parse_arrivals`), with the leaves parsed."""
    p = parsed.filter(F.col("status").isin("ok", "empty"))
    leaves = parsed.schema["arrival"].dataType.elementType.names
    e = p.select(
        "response_id", "sweep_id", "fetched_at", "stop",
        F.posexplode("arrival").alias("pos0", "a"),
    )
    return e.select(
        "response_id", "sweep_id", "fetched_at", "stop", (F.col("pos0") + 1).cast("int").alias("pos"),
        *[F.col(f"a.{k}").alias(v) for k, v in _ARRIVAL_OUT.items() if k in leaves],
    )


def arrivals_xml_scan(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per arrival child of readable ('ok' or 'empty') arrivals responses.

    ``dedupe=False`` keeps copies of a response (for streams, which skip
    them with their own state).
    """
    out = explode_arrivals(parse_arrivals(responses))
    return out.dropDuplicates(["response_id", "pos"]) if dedupe else out


def vehicles_xml_scan(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per vehicle child of readable vehicle responses.

    ``dedupe=False`` leaves copies of a response in place for callers that
    group by response_id anyway (which removes them without a second shuffle).
    """
    p = parse_vehicles(responses).filter(F.col("status").isin("ok", "empty", "no_valid_trip"))
    e = p.select(
        "response_id", "request_key", "poll_id", "attempt", "fetched_at",
        F.posexplode("vehicle").alias("pos0", "v"),
    )
    out = e.select(
        "response_id", "request_key", "poll_id", "attempt", "fetched_at",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        *[F.col(f"v.{k}").alias(k) for k in VEHICLE_LEAVES],
    )
    return out.dropDuplicates(["response_id", "pos"]) if dedupe else out


def response_quarantine(responses: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Responses the live flows cannot use, or that landed more than once.

    'duplicate' when a response_id is on more than one row; 'no_body',
    'malformed' or 'error' from the status.  ``copies`` counts the rows.
    """
    copies = responses.groupBy("response_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.first("kind").alias("kind")
    )
    st = status if status is not None else response_status(responses)
    dup = copies.filter(F.col("copies") > 1).select("response_id", "kind", F.lit("duplicate").alias("reason"), "copies")
    bad = (
        st.filter(F.col("status").isin("no_body", "malformed", "error"))
        .select("response_id", F.col("status").alias("reason"))
        .join(copies, "response_id")
        .select("response_id", "kind", "reason", "copies")
    )
    return dup.unionByName(bad)
