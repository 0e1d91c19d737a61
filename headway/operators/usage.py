"""Request counting against the daily quota of the transit service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import local_date, utc_date

DAILY_LIMIT = 250_000
PAUSE_RATIO = 0.95


def requests(responses: DataFrame) -> DataFrame:
    """One row per request: each arrivals response and each poll's first attempt.

    Copies of a response (same response_id) count once.
    """
    r = responses.filter(
        (F.col("kind") == "arrivals") | ((F.col("kind") == "vehicle") & (F.col("attempt") == 1))
    ).select("response_id", "fetched_at")
    return r.dropDuplicates(["response_id"])


def daily_api_hits(responses: DataFrame) -> DataFrame:
    """Requests per local day."""
    return requests(responses).groupBy(local_date("fetched_at").alias("date")).agg(F.count(F.lit(1)).alias("hits"))


def limit_reached(count_col, limit: int = DAILY_LIMIT, ratio: float = PAUSE_RATIO):
    """True once the day's count reaches the pause threshold (limit * ratio)."""
    return F.col(count_col) >= F.lit(limit * ratio)


def quota_status(hits: DataFrame, first_day: dt.date, last_day: dt.date,
                 limit: int = DAILY_LIMIT, ratio: float = PAUSE_RATIO) -> DataFrame:
    """Every day from ``first_day`` to ``last_day``: its count (0 if none) and the pause flag."""
    days = hits.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date")
    )
    j = days.join(hits, "date", "left").select("date", F.coalesce("hits", F.lit(0)).cast("bigint").alias("api_count"))
    return j.withColumn("limit_reached", limit_reached("api_count", limit, ratio))


def response_days(responses: DataFrame) -> DataFrame:
    """Local and UTC day of every distinct response."""
    r = responses.select("response_id", "fetched_at").dropDuplicates(["response_id"])
    return r.select("response_id", local_date("fetched_at").alias("local_date"), utc_date("fetched_at").alias("utc_date"))
