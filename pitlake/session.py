"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "pitlake") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution is on so that small join sides measured at run time are
    broadcast, skewed join partitions are split and tiny shuffles coalesce.
    The master and the number of shuffle partitions are set only if given;
    otherwise those of ``spark-submit`` and the cluster's configuration hold.
    The web UI stays off.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only when neither is set in a local-mode session (one machine, as in
    tests) a fresh folder is made and registered so that later jobs use the
    same place.  On a cluster a machine-local folder would not survive the
    loss of an executor, so an unset folder is an error there.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on shared storage (HDFS, object store) "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="pitlake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return the reloaded table.

    The result reads from reliable files: losing an executor later does not
    recompute the plan, and the lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
