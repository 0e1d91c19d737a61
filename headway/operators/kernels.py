"""Plain-Python kernels that run inside Spark tasks on pandas batches.

This module imports nothing from Spark so that it travels with the task
(pickled by value) and needs no installation on the executors.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd

DEFAULT_CADENCE_S = 15
HISTORY = 10


def cadence_of(times: list[int]) -> int:
    """Largest gap between neighbours among the last ten times, at least 0; 15 below two."""
    last = times[-HISTORY:]
    if len(last) < 2:
        return DEFAULT_CADENCE_S
    return max(0, max(b - a for a, b in zip(last, last[1:])))


class CadenceGate:
    """Per-vehicle gate state: accepted times (last ten) and current cadence."""

    __slots__ = ("times", "cadence")

    def __init__(self, times: list[int] | None = None, cadence: int = DEFAULT_CADENCE_S):
        self.times = list(times or [])
        self.cadence = cadence

    def offer(self, t: int) -> int | None:
        """Offer a report time; return the new cadence if accepted, else None."""
        if self.times and t < self.times[-1] + self.cadence:
            return None
        self.cadence = cadence_of(self.times)
        self.times.append(t)
        del self.times[:-HISTORY]
        return self.cadence


def gate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run the gate over rows sorted by (vehicle, order), batch after batch.

    The state of the vehicle in progress carries over batch boundaries, so
    a vehicle's reports stream through in constant memory.  A row with
    ``_times`` is no report but what an earlier run remembers of the vehicle.
    """
    current: str | None = None
    gate = CadenceGate()
    cols = ["vehicle", "response_id", "_t", "_f", "cadence_s"]
    for pdf in batches:
        keep, cad = [], []
        secs = (pdf["_t"] // 1_000_000).tolist()
        memory = pdf["_times"].tolist() if "_times" in pdf else [None] * len(pdf)
        for i, v in enumerate(pdf["vehicle"].tolist()):
            if memory[i] is not None:
                current, gate = v, CadenceGate([int(t) for t in memory[i]], int(pdf["_cadence"].iloc[i]))
                continue
            if v != current:
                current, gate = v, CadenceGate()
            c = gate.offer(int(secs[i]))
            if c is not None:
                keep.append(i)
                cad.append(c)
        out = pdf.iloc[keep][["vehicle", "response_id", "_t", "_f"]].copy()
        out["cadence_s"] = pd.Series(cad, index=out.index, dtype="int64")
        yield out[cols]


