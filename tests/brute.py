"""Plain-Python versions of the response flows, for comparison in tests.

They read the tables with pyarrow, parse bodies with ``xml.etree`` and loop
over rows; nothing is shared with the Spark code.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

LOCAL = dt.timezone(dt.timedelta(hours=-10))
UTC = dt.timezone.utc
REPORT = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)")


def responses(folder: str) -> list[dict]:
    """Distinct responses (first copy of each id), in table order."""
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/responses.parquet").to_pylist():
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def norm(v):
    if v is None:
        return None
    t = v.strip()
    if t == "":
        return None
    if t.isascii() and t.isdigit():
        return t.lstrip("0") or "0"
    return t


def report_time(text):
    if text is None:
        return None
    m = REPORT.fullmatch(text)
    if not m:
        return None
    mo, d, y, h, mi, s, half = m.groups()
    h, mi, s = int(h), int(mi), int(s)
    if not 1 <= h <= 12 or mi > 59 or s > 59:
        return None
    h = h % 12 + (12 if half == "PM" else 0)
    try:
        local = dt.datetime(int(y), int(mo), int(d), h, mi, s, tzinfo=LOCAL)
    except ValueError:
        return None
    return local.astimezone(UTC).replace(tzinfo=None)


def children(body: str | None, root: str, child: str):
    """(status-ish, list of child dicts) or None when unreadable."""
    if body is None:
        return None
    try:
        doc = ET.fromstring(body)
    except ET.ParseError:
        return None
    if doc.tag != root:
        return None
    if doc.find("errorMessage") is not None:
        return "error", []
    kids = []
    for el in doc.findall(child):
        kids.append({c.tag: (c.text or "") for c in el})
    return "read", kids


def latest_reports(folder: str) -> dict[int, dict]:
    out = {}
    for r in responses(folder):
        if r["kind"] != "vehicle":
            continue
        got = children(r["body"], "vehicles", "vehicle")
        if not got or got[0] != "read":
            continue
        best = None
        for pos, k in enumerate(got[1], 1):
            trip = (k.get("trip") or "").strip() if k.get("trip") is not None else None
            if not trip or not (trip.isascii() and trip.isdigit()):
                continue
            t = report_time(k.get("last_message"))
            rank = (t is not None, t or dt.datetime.min, -pos)
            if best is None or rank > best[0]:
                best = (rank, {"response_id": r["response_id"], "pos": pos, "vehicle": norm(k.get("number")),
                               "trip_id": int(trip), "last_message_at": t, "child": k,
                               "fetched_at": r["fetched_at"].astimezone(UTC).replace(tzinfo=None)})
        if best:
            out[r["response_id"]] = best[1]
    return out


def cadence_of(times):
    last = times[-10:]
    if len(last) < 2:
        return 15
    return max(0, max(b - a for a, b in zip(last, last[1:])))


def secs(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def by_vehicle(latest: dict[int, dict]):
    groups = defaultdict(list)
    for r in latest.values():
        if r["last_message_at"] is not None:
            groups[r["vehicle"]].append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
    return groups


def report_cadence(latest):
    out = {}
    for v, rows in by_vehicle(latest).items():
        times = []
        for r in rows:
            times.append(secs(r["last_message_at"]))
            out[r["response_id"]] = cadence_of(times)
    return out


def cadence_gate(latest):
    out = {}
    for v, rows in by_vehicle(latest).items():
        acc, c = [], 15
        for r in rows:
            t = secs(r["last_message_at"])
            if acc and t < acc[-1] + c:
                continue
            c = cadence_of(acc)
            acc.append(t)
            out[r["response_id"]] = c
    return out


def assignment_changes(folder: str, scope: str = "sweep") -> set[tuple[int, int]]:
    rows = []
    for r in responses(folder):
        if r["kind"] != "arrivals":
            continue
        got = children(r["body"], "stopTimes", "arrival")
        if not got or got[0] != "read":
            continue
        for pos, k in enumerate(got[1], 1):
            veh = k.get("vehicle")
            if veh == "???":
                continue
            trip = k.get("trip")
            trip = trip.strip() if trip is not None else None
            if not trip or not (trip.isascii() and trip.isdigit()):
                continue
            rows.append(((r["fetched_at"], r["response_id"], pos), r["sweep_id"], int(trip), norm(veh), r["response_id"], pos))
    rows.sort(key=lambda x: x[0])
    last, kept = {}, set()
    for _, sweep, trip, veh, rid, pos in rows:
        key = (sweep, trip) if scope == "sweep" else trip
        if key not in last or last[key] != veh:
            kept.add((rid, pos))
        last[key] = veh
    return kept


def statuses(folder: str) -> dict[int, tuple[str, int]]:
    roots = {"arrivals": ("stopTimes", "arrival"), "vehicle": ("vehicles", "vehicle")}
    out = {}
    for r in responses(folder):
        root, child = roots[r["kind"]]
        body = r["body"]
        if body is None:
            out[r["response_id"]] = ("no_body", 0)
            continue
        try:
            doc = ET.fromstring(body)
        except ET.ParseError:
            out[r["response_id"]] = ("malformed", 0)
            continue
        if doc.tag != root:
            out[r["response_id"]] = ("malformed", 0)
            continue
        kids = doc.findall(child)
        if doc.find("errorMessage") is not None:
            status = "error"
        elif not kids:
            status = "empty"
        elif r["kind"] == "vehicle" and not any(
            (k.findtext("trip") or "").strip().isdigit() and (k.findtext("trip") or "").strip().isascii() for k in kids
        ):
            status = "no_valid_trip"
        else:
            status = "ok"
        out[r["response_id"]] = (status, len(kids))
    return out


def poll_outcomes(folder: str) -> dict[int, tuple[str, int, str]]:
    status = statuses(folder)
    latest = latest_reports(folder)
    polls = defaultdict(list)
    for r in responses(folder):
        if r["kind"] == "vehicle" and r["poll_id"] is not None:
            polls[r["poll_id"]].append(r)
    per_vehicle = defaultdict(list)
    for pid, rows in polls.items():
        rows.sort(key=lambda r: (r["attempt"], r["fetched_at"]))
        per_vehicle[norm(rows[0]["request_key"])].append((rows[0]["fetched_at"], pid, rows))
    out = {}
    for vehicle, items in per_vehicle.items():
        items.sort(key=lambda x: (x[0], x[1]))
        earlier = None
        for _, pid, rows in items:
            outcome, used = "exhausted", len(rows)
            for i, r in enumerate(rows, 1):
                st = status[r["response_id"]][0]
                t = latest.get(r["response_id"], {}).get("last_message_at")
                fresh = st == "ok" and (earlier is None or (t is not None and t > earlier))
                if fresh or st in ("error", "empty", "no_valid_trip"):
                    outcome, used = ("accepted" if fresh else "rejected"), i
                    break
            out[pid] = (vehicle, used, outcome)
            times = [latest[r["response_id"]]["last_message_at"] for r in rows
                     if r["response_id"] in latest and status[r["response_id"]][0] == "ok"
                     and latest[r["response_id"]]["last_message_at"] is not None]
            if times:
                earlier = max(times) if earlier is None else max(earlier, max(times))
    return out


ARRIVAL = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}) (AM|PM)")


def arrival_time(date, clock):
    if date is None or clock is None:
        return None
    m = ARRIVAL.fullmatch(f"{date} {clock}")
    if not m:
        return None
    mo, d, y, h, mi, half = m.groups()
    h, mi = int(h), int(mi)
    if not 1 <= h <= 12 or mi > 59:
        return None
    try:
        local = dt.datetime(int(y), int(mo), int(d), h % 12 + (12 if half == "PM" else 0), mi, tzinfo=LOCAL)
    except ValueError:
        return None
    return local.astimezone(UTC).replace(tzinfo=None)


def arrival_board(folder: str) -> dict[tuple[str, int], tuple[int, int]]:
    """(stop, position) -> (response_id, arrival id text as int or None)."""
    status = statuses(folder)
    best = {}
    for r in responses(folder):
        if r["kind"] == "arrivals" and status[r["response_id"]][0] == "ok":
            k = (r["fetched_at"], r["response_id"])
            if r["request_key"] not in best or k > best[r["request_key"]][0]:
                best[r["request_key"]] = (k, r)
    out = {}
    for stop, (_, r) in best.items():
        kids = children(r["body"], "stopTimes", "arrival")[1]
        rows = [(arrival_time(k.get("date"), k.get("stopTime")), pos) for pos, k in enumerate(kids, 1)]
        rows.sort(key=lambda x: (x[0] is None, x[0] or dt.datetime.min, x[1]))
        for position, (_, pos) in enumerate(rows, 1):
            out[(stop, position)] = (r["response_id"], pos)
    return out


def recent_reports(latest, n=10):
    out = {}
    for v, rows in by_vehicle(latest).items():
        for rank, r in enumerate(reversed(rows[-n:]), 1):
            out[(v, rank)] = r["response_id"]
    return out


def change_rows(folder: str) -> list[dict]:
    """Assignment changes (scope sweep) with their values, in arrival order."""
    rows = []
    for r in responses(folder):
        if r["kind"] != "arrivals":
            continue
        got = children(r["body"], "stopTimes", "arrival")
        if not got or got[0] != "read":
            continue
        for pos, k in enumerate(got[1], 1):
            veh = k.get("vehicle")
            if veh == "???":
                continue
            trip = k.get("trip")
            trip = trip.strip() if trip is not None else None
            if not trip or not (trip.isascii() and trip.isdigit()):
                continue
            rows.append({"order": (r["fetched_at"], r["response_id"], pos), "sweep_id": r["sweep_id"],
                         "trip_id": int(trip), "vehicle": norm(veh), "route": norm(k.get("route")),
                         "canceled": (k.get("canceled") or "").strip() == "1",
                         "fetched_at": r["fetched_at"].astimezone(UTC).replace(tzinfo=None)})
    rows.sort(key=lambda x: x["order"])
    last, kept = {}, []
    for c in rows:
        key = (c["sweep_id"], c["trip_id"])
        if key not in last or last[key] != c["vehicle"]:
            kept.append(c)
        last[key] = c["vehicle"]
    return kept


def sweep_simulation(folder: str, route: str = "3"):
    """Apply sweeps one by one; return the final trip table and per-sweep counts."""
    state = {}
    for r in pq.read_table(f"{folder}/trips_info.parquet").to_pylist():
        r = dict(r)
        r["vehicle_last_updated"] = r["vehicle_last_updated"].astimezone(UTC).replace(tzinfo=None)
        state[r["trip_id"]] = r

    def roster():
        return {norm(t["vehicle_number"]) for t in state.values() if t["active"] and t["route"] == route}

    starts = {}
    for r in responses(folder):
        if r["kind"] == "arrivals" and r["sweep_id"] is not None:
            s = starts.get(r["sweep_id"])
            starts[r["sweep_id"]] = r["fetched_at"] if s is None else min(s, r["fetched_at"])
    changes = change_rows(folder)
    counts = {}
    prev = roster()
    for sweep in sorted(starts, key=lambda s: (starts[s], s)):
        for t in state.values():
            t["active"] = False
        mine = [c for c in changes if c["sweep_id"] == sweep]
        for c in mine:
            t = state.get(c["trip_id"])
            if t is None:
                state[c["trip_id"]] = {"trip_id": c["trip_id"], "active": True, "canceled": c["canceled"],
                                       "route": c["route"], "vehicle_number": c["vehicle"],
                                       "vehicle_last_updated": c["fetched_at"]}
            else:
                t.update(active=True, vehicle_number=c["vehicle"], vehicle_last_updated=c["fetched_at"])
        cur = roster()
        counts[sweep] = (len(mine), len(cur - prev), len(prev - cur), len(cur))
        prev = cur
    return state, counts


def trips_info(folder: str) -> dict[int, dict]:
    out = {}
    for r in pq.read_table(f"{folder}/trips_info.parquet").to_pylist():
        r = dict(r)
        r["vehicle_last_updated"] = r["vehicle_last_updated"].astimezone(UTC).replace(tzinfo=None)
        out[r["trip_id"]] = r
    return out


def upsert_trip_assignments(folder: str) -> dict[int, tuple]:
    state = trips_info(folder)
    for c in change_rows(folder):
        t = state.get(c["trip_id"])
        if t is None:
            state[c["trip_id"]] = {"trip_id": c["trip_id"], "active": True, "canceled": c["canceled"], "route": c["route"],
                                   "vehicle_number": c["vehicle"], "vehicle_last_updated": c["fetched_at"]}
        else:
            t.update(active=True, vehicle_number=c["vehicle"], vehicle_last_updated=c["fetched_at"])
    return {k: (v["active"], v["canceled"], v["route"], v["vehicle_number"], v["vehicle_last_updated"]) for k, v in state.items()}


def touch_if_changed(folder: str) -> dict[int, tuple]:
    """Last assigned arrival per trip against the stored row, nulls equal."""
    last = {}
    for r in responses(folder):
        if r["kind"] != "arrivals":
            continue
        got = children(r["body"], "stopTimes", "arrival")
        if not got or got[0] != "read":
            continue
        for pos, k in enumerate(got[1], 1):
            if k.get("vehicle") == "???":
                continue
            trip = k.get("trip")
            trip = trip.strip() if trip is not None else None
            if not trip or not (trip.isascii() and trip.isdigit()):
                continue
            order = (r["fetched_at"], r["response_id"], pos)
            if int(trip) not in last or order > last[int(trip)][0]:
                last[int(trip)] = (order, (True, (k.get("canceled") or "").strip() == "1", norm(k.get("route")),
                                           norm(k.get("vehicle"))), r["fetched_at"].astimezone(UTC).replace(tzinfo=None))
    state = trips_info(folder)
    out = {k: (v["active"], v["canceled"], v["route"], v["vehicle_number"], v["vehicle_last_updated"]) for k, v in state.items()}
    for trip, (_, new, at) in last.items():
        old = out.get(trip)
        if old is not None and old[:4] == new:
            continue
        out[trip] = new + (at,)
    return out
