"""Per-key state functions for ``applyInPandasWithState``.

Plain Python over pandas, importing nothing from Spark so they travel with
the task.  Each function sorts a key's new rows into landing order
(response_id, then position), skips rows it has already seen (a response
that landed twice), updates the key's state and yields its output rows.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd

from headway.operators.kernels import DEFAULT_CADENCE_S, HISTORY, cadence_of


def _rows(pdfs: Iterator[pd.DataFrame], keys: list[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).drop_duplicates(keys).sort_values(keys, kind="stable")


ASSIGNMENT_OUT = ["response_id", "pos", "sweep_id", "trip_id", "vehicle", "route", "canceled"]


def assignment_changes_state(key, pdfs, state) -> Iterator[pd.DataFrame]:
    """Emit an arrival when its vehicle differs from the trip's previous one.

    State: whether a vehicle was seen, the last vehicle, the and the last
    (response_id, pos) processed.
    """
    rows = _rows(pdfs, ["response_id", "pos"])
    if state.exists:
        seen, last, seen_rid, seen_pos = state.get
    else:
        seen, last, seen_rid, seen_pos = False, None, -1, -1
    keep = []
    for i, r in enumerate(rows.itertuples(index=False)):
        rid, pos = int(r.response_id), int(r.pos)
        if (rid, pos) <= (seen_rid, seen_pos):
            continue
        v = None if pd.isna(r.vehicle) else r.vehicle
        if not seen or v != last:
            keep.append(i)
        seen, last, seen_rid, seen_pos = True, v, rid, pos
    state.update((seen, last, seen_rid, seen_pos))
    if keep:
        yield rows.iloc[keep][ASSIGNMENT_OUT]


def cadence_gate_state(key, pdfs, state) -> Iterator[pd.DataFrame]:
    """Accept a report when it comes at least one cadence after the last accepted one.

    State: the last ten accepted times (seconds), the cadence and the last
    response_id processed.  Accepted rows are emitted with ``cadence_s``.
    """
    rows = _rows(pdfs, ["response_id"])
    if state.exists:
        times, cadence, seen_rid = state.get
        times = [int(t) for t in times]
    else:
        times, cadence, seen_rid = [], DEFAULT_CADENCE_S, -1
    keep, cads = [], []
    for i, (rid, t_us) in enumerate(zip(rows.get("response_id", []), rows.get("_t", []))):
        rid = int(rid)
        if rid <= seen_rid:
            continue
        seen_rid = rid
        t = int(t_us) // 1_000_000
        if times and t < times[-1] + cadence:
            continue
        cadence = cadence_of(times)
        times = (times + [t])[-HISTORY:]
        keep.append(i)
        cads.append(cadence)
    state.update((times, cadence, seen_rid))
    if keep:
        out = rows.iloc[keep].copy()
        out["cadence_s"] = pd.Series(cads, index=out.index, dtype="int64")
        yield out
