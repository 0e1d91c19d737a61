"""The trip table after every sweep, and search names."""

from __future__ import annotations

import unicodedata

import pytest

from headway.functions.names import clean_name
from headway.plans import fleet, schedule
from headway.plans.inputs import Inputs

import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def expected_history(folder):
    """Apply sweeps one by one; note each trip's state after every one."""
    state = {t: tuple(r[c] for c in fleet.STATE) for t, r in brute.trips_info(folder).items()}
    starts = {}
    for r in brute.responses(folder):
        if r["kind"] == "arrivals" and r["sweep_id"] is not None:
            starts[r["sweep_id"]] = min(r["fetched_at"], starts.get(r["sweep_id"], r["fetched_at"]))
    changes = brute.change_rows(folder)
    runs = {t: [[0, None, s]] for t, s in state.items()}
    tables = [dict(state)]
    for n, sweep in enumerate(sorted(starts, key=lambda s: (starts[s], s)), 1):
        state = {t: (False, *s[1:]) for t, s in state.items()}
        for c in changes:
            if c["sweep_id"] == sweep:
                _, canceled, route, *_ = state.get(c["trip_id"], (None, c["canceled"], c["route"]))
                state[c["trip_id"]] = True, canceled, route, c["vehicle"], c["fetched_at"]
        for t, s in state.items():
            own = runs.setdefault(t, [])
            if not own or own[-1][2] != s:
                if own:
                    own[-1][1] = n - 1
                own.append([n, None, s])
        tables.append(dict(state))
    return {(t, since): (until, *s) for t, own in runs.items() for since, until, s in own}, tables


def test_trip_assignment_history(spark, folder):
    expected, tables = expected_history(folder)
    history = fleet.trip_assignment_history(spark, folder)
    assert {(r.trip_id, r.from_sweep): tuple(r)[2:] for r in history.collect()} == expected
    for n in (0, 1, len(tables) // 2, len(tables) - 1):
        assert {r.trip_id: tuple(r)[1:] for r in fleet.trips_at_sweep(history, n).collect()} == tables[n]


def test_stop_names(spark, folder):
    stops = {r.stop_id: r.stop_name for r in Inputs(spark, folder).current("stops").collect()}
    got = {r.stop_id: (r.stop_name, r.search_name) for r in schedule.stop_names_clean(spark, folder).collect()}
    assert got == {i: (n, clean_name(n)) for i, n in stops.items()}


def test_clean_names():
    assert clean_name(" P\u014cHAKU St  ") == "p\u014dhaku st"
    assert clean_name("\u00a0\u2003\t") == "" and clean_name(None) is None
    for name in ("PO\u0304HAKU", "\u0130stanbul", "\u039f\u0394\u039f\u03a3 ", "J\u030c", "a  b\u2019s "):
        cleaned = clean_name(name)
        assert clean_name(cleaned) == cleaned == clean_name(unicodedata.normalize("NFD", name))
