"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "headway.warehouse"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Instants are stored in UTC; local (service-area) times are computed with
    explicit offsets, so the session zone only affects how timestamps print.
    It is pinned to UTC so that printed values and casts agree everywhere.
    Names are case-sensitive, as element names in XML are.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.caseSensitive", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must name one (HDFS or object storage).  Only a session in
    local mode, where the machine's disk is what every task sees, gets a
    fresh temporary folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; it must name a folder shared by "
                "all executors (for example on HDFS or object storage)"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="headway-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs write their tables.

    ``headway.warehouse`` when set, else a ``headway`` folder below the
    shared checkpoint folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/headway"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
