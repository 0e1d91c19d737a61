"""Versioned Parquet tables.

Plain Parquet cannot be overwritten while it is being read, and a job may
read a table's current state and write its next state in one run.  Each
write therefore goes to a new version folder ``<root>/<name>/v=<stamp>``;
readers take the newest version that finished (has ``_SUCCESS``).  A
replayed write produces a new version and never touches older ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    folder = f"{root.rstrip('/')}/{name}"
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    done = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                done.append(p.toString())
    return sorted(done)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    found = _versions(spark, root, name)
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, root, name)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and return its path."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/v={stamp}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return a DataFrame that reads it back."""
    path = write_version(df, root, name, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_run(df: DataFrame, root: str, name: str, run: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add the rows of one run (named by what it read) to a history, and return them as stored.

    A rerun adds a new version of its own rows; readers take the newest of
    each run, so other runs' rows stay and none counts twice.
    """
    return store(df, root, f"{name}/{_run_folder(run)}", partition_by)


def _run_folder(run: str) -> str:
    return "run=" + hashlib.sha256(run.rstrip("/").encode()).hexdigest()[:16]


def read_runs(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A whole history: the newest version of every run's rows."""
    folder = f"{root.rstrip('/')}/{name}"
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return None
    runs = [s.getPath().getName() for s in fs.listStatus(jpath) if s.getPath().getName().startswith("run=")]
    parts = [part for run in sorted(runs) if (part := read_latest(spark, folder, run)) is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def run_root(root: str, name: str, run: str) -> str:
    """The folder for all that the runs over one input store."""
    return f"{root.rstrip('/')}/{name}/{_run_folder(run)}"


def store_day(df: DataFrame, root: str, name: str, day: dt.date, partition_by: list[str] | None = None) -> DataFrame:
    """Write what one day's run makes of a table, as a new version for that day; return it as stored."""
    return store(df, root, f"{name}/day={day}", partition_by)


def stored_days(spark: SparkSession, root: str, name: str, first: dt.date | None = None, before: dt.date | None = None) -> list[str]:
    """Paths of the newest version of each stored day from ``first`` on and before ``before``, in date order."""
    folder = f"{root.rstrip('/')}/{name}"
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    days = sorted(n[4:] for s in fs.listStatus(jpath) if (n := s.getPath().getName()).startswith("day="))
    chosen = [d for d in days if (first is None or d >= str(first)) and (before is None or d < str(before))]
    return [path for d in chosen if (path := latest_version(spark, folder, f"day={d}")) is not None]


def write_all(jobs: dict[str, "callable"], threads: int = 8) -> dict[str, str]:
    """Run independent writes concurrently; each value returns the written path.

    Spark schedules jobs from several threads side by side, so many small
    tables do not wait on each other's scheduling overhead.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write a micro-batch's output under its batch id.

    A replayed batch overwrites only its own folder, so outputs stay
    exactly once across restarts.
    """
    path = batch_path(root, name, batch_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _batches(spark: SparkSession, root: str, name: str, after: int = -1, before: int | None = None) -> list[tuple[int, str]]:
    """Complete batch outputs of a table with ids above ``after`` and below ``before``, in order."""
    folder = f"{root.rstrip('/')}/{name}"
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if not (status.isDirectory() and p.getName().startswith("batch=")):
            continue
        batch = int(p.getName().split("=", 1)[1])
        if after < batch and (before is None or batch < before) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            found.append((batch, p.toString()))
    return sorted(found)


def read_before(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame | None:
    """The newest batch output written before ``batch_id`` (a state as of then), or None."""
    earlier = _batches(spark, root, name, before=batch_id)
    return spark.read.parquet(earlier[-1][1]) if earlier else None


def read_batches(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """All complete batch outputs of a table, as one DataFrame."""
    paths = [p for _, p in _batches(spark, root, name)]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.option("basePath", f"{root.rstrip('/')}/{name}").parquet(*paths)
    return df.drop("batch")


def read_last_batch(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    found = _batches(spark, root, name)
    return spark.read.parquet(found[-1][1]) if found else None


class ChangingTable:
    """A keyed table that micro-batches change, stored as the rows that each of them changed.

    Now and then the whole table is written too, so that a read needs only the newest whole one and the changes since:
    once these take as many bytes as it does, or ``most_changes`` batches made them.  So the bytes written follow the
    changes, not the size of the table.  ``initial`` is the table before the first batch.  A batch that runs again
    replaces what it wrote, and never reads that.
    """

    def __init__(self, root: str, name: str, key: str, initial: DataFrame, most_changes: int = 100):
        self.root, self.name, self.key, self.initial, self.most_changes = root, name, key, initial, most_changes
        self.spark = initial.sparkSession
        self._log = f"{name}_changes"
        self._log_schema = StructType([*initial.schema.fields, StructField("changed_in", LongType())])

    def _stored(self, before: int | None) -> tuple[list[str], list[str]]:
        """The newest whole table, if any, and the changes since."""
        whole = _batches(self.spark, self.root, self.name, before=before)[-1:]
        since = whole[0][0] if whole else -1
        return [p for _, p in whole], [p for _, p in _batches(self.spark, self.root, self._log, after=since, before=before)]

    def _matching(self, rows: DataFrame, keys: DataFrame | None, how: str) -> DataFrame:
        if keys is None:
            return rows
        return rows.join(keys.select(F.col(self.key).alias("_key")), F.col(self.key).eqNullSafe(F.col("_key")), how)

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as the batches before ``before`` left it (all batches by default), or only its rows with given ``keys``."""
        whole, changes = self._stored(before)
        table = self.spark.read.schema(self.initial.schema).parquet(*whole) if whole else self.initial
        table = self._matching(table, keys, "left_semi")
        if not changes:
            return table
        log = self._matching(self.spark.read.schema(self._log_schema).parquet(*changes), keys, "left_semi")
        newest = log.groupBy(F.col(self.key).alias("_k")).agg(F.max_by(F.struct(*self.initial.columns), "changed_in").alias("_row")).select("_row.*")
        return self._matching(table, newest, "left_anti").unionByName(newest)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch added or changed, one per key."""
        rows = changed.select(*self.initial.columns, F.lit(batch_id).cast("long").alias("changed_in"))
        write_batch(rows, self.root, self._log, batch_id)
        whole, changes = self._stored(batch_id + 1)
        if changes and (len(changes) >= self.most_changes or self._bytes(changes) >= self._bytes(whole)):
            write_batch(self.read(batch_id + 1), self.root, self.name, batch_id)

    def _bytes(self, paths: list[str]) -> int:
        return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in (_fs(self.spark, p) for p in paths))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for parsed responses that several branches of one job read: each
    branch prunes columns differently, so without this every branch would
    parse the bodies again.  A reliable checkpoint (not a local one) also
    survives the loss of executors.
    """
    from headway.session import checkpoint_root

    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
