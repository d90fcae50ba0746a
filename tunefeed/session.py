"""Session settings and the shared work folder of the feed's jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting guards the
# hot artist and the large source objects; UTC keeps hour windows and years
# independent of the cluster's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "tunefeed", hive: bool = False, **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    With ``hive``, tables live in the Hive metastore that Spark is configured
    for and outlast the process.
    """
    builder = SparkSession.builder.appName(app_name)
    if hive:
        builder = builder.enableHiveSupport()
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    This is ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``); without one, the warehouse
    directory. Both name storage every executor can reach.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tunefeed/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def object_store_settings(endpoint: str | None = None, path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible store (``s3a://`` paths).

    Credentials come from the standard AWS environment variables through
    Hadoop's default provider chain; only the endpoint and addressing style
    are set here. Pass the result to ``build_session``.
    """
    conf = {"spark.hadoop.fs.s3a.path.style.access": str(path_style).lower()}
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return conf


def checkpointed(df):
    """``df.checkpoint()`` (eager, written to the shared checkpoint folder).

    When the session has no checkpoint folder yet, one is set under its
    shared folder (see ``shared_dir``) first.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/tunefeed/checkpoints")
    return df.checkpoint()
