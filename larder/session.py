"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps without a zone, ANSI
# arithmetic (overflow raises instead of wrapping) and adaptive execution so
# that join strategies, partition counts and skewed keys are re-planned from
# runtime sizes. Parquet files are estimated at 8x their compressed size
# (about what columnar compression saves on these tables), so the planner's
# broadcast size check compares real sizes: a fact table whose compressed file
# is a few MB is never broadcast, small dimension tables still are.
DEFAULT_CONF = {
    "spark.sql.sources.fileCompressionFactor": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def make_session(master: str = "local[8]", app: str = "larder", shuffle_partitions: int = 8,
                 **conf: str) -> SparkSession:
    """Build (or reuse) a session with the library's settings.

    On a cluster, leave ``master`` to spark-submit by passing ``master=None`` and
    size ``shuffle_partitions`` to the data (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and quarantine tables.

    It is the folder the session names in ``spark.checkpoint.dir``. When that is
    unset and Spark runs in local mode (tests, a laptop), a fresh folder is made
    and registered; on a cluster the setting is required, since a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        current = tempfile.mkdtemp(prefix="larder-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")
