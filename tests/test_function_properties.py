"""Column functions against plain Python on many generated texts (all made up)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from headway.functions import time as tf
from headway.functions.ids import normalize_id

import brute


def texts(rnd: random.Random, n: int) -> list[str]:
    pieces = ["0", "00", "020", "7", "12", "W2", "???", " ", "\t", "", "a", "-1", "1.5", "٣"]
    return ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 4))) for _ in range(n)]


def stamps(rnd: random.Random, n: int, seconds: bool) -> list[str]:
    out = []
    for _ in range(n):
        mo, d = rnd.randint(0, 13), rnd.randint(0, 32)
        y = rnd.choice([2023, 2024, 2026, 999])
        h, mi, s = rnd.randint(0, 13), rnd.randint(0, 61), rnd.randint(0, 61)
        pad = rnd.random() < 0.3
        half = rnd.choice(["AM", "PM", "am", "XM"])
        date = f"{mo:02d}/{d:02d}/{y}" if pad else f"{mo}/{d}/{y}"
        clock = f"{h:02d}:{mi:02d}" if pad else f"{h}:{mi:02d}"
        if seconds:
            clock += f":{s:02d}" if rnd.random() < 0.9 else f":{s}"
        text = f"{date} {clock} {half}"
        if rnd.random() < 0.05:
            text = " " + text
        out.append(text)
    return out


def test_normalize_id_matches_python(spark):
    vals = texts(random.Random(3), 400) + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.n for r in df.select(normalize_id("v").alias("n")).collect()]
    assert got == [brute.norm(v) for v in vals]


def test_report_instant_matches_python(spark):
    vals = stamps(random.Random(5), 600, seconds=True)
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.t for r in df.select(tf.report_instant("v").alias("t")).collect()]
    assert got == [brute.report_time(v) for v in vals]


def test_arrival_instant_matches_python(spark):
    vals = stamps(random.Random(11), 600, seconds=False)
    pairs = [tuple(v.rsplit(" ", 2)[0:1]) + (" ".join(v.rsplit(" ", 2)[1:]),) for v in vals]
    df = spark.createDataFrame(pairs, "d string, c string")
    got = [r.t for r in df.select(tf.arrival_instant("d", "c").alias("t")).collect()]
    assert got == [brute.arrival_time(d, c) for d, c in pairs]


def test_clock_seconds_and_service_instant(spark):
    rnd = random.Random(9)
    clocks = [f"{rnd.randint(0, 35)}:{rnd.randint(0, 65):02d}:{rnd.randint(0, 65):02d}" for _ in range(300)] + [
        "4:05:00", "04:05", "x", None]
    day = dt.date(2026, 2, 10)
    df = spark.createDataFrame([(c,) for c in clocks], "c string")
    rows = df.select(
        tf.clock_seconds("c").alias("s"),
        tf.service_instant("c", F.lit(day)).alias("a"),
        tf.service_instant("c", F.lit(day), rollover=True).alias("b"),
    ).collect()

    def secs(c):
        parts = c.split(":") if c else []
        if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) > 2 or len(parts[1]) != 2 or len(parts[2]) != 2:
            return None
        h, m, s = map(int, parts)
        return None if m > 59 or s > 59 else h * 3600 + m * 60 + s

    midnight_utc = dt.datetime(2026, 2, 10, 10, 0)
    for c, r in zip(clocks, rows):
        s = secs(c)
        assert r.s == s
        if s is None or s >= 30 * 3600:
            assert r.a is None and r.b is None
        elif s < 24 * 3600:
            assert r.a == r.b == midnight_utc + dt.timedelta(seconds=s)
        else:
            assert r.a == midnight_utc + dt.timedelta(seconds=s - 86400)
            assert r.b == midnight_utc + dt.timedelta(seconds=s)
