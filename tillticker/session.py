"""Session helpers: configuration that every job expects, and the shared
folder for checkpoints and intermediate tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  UTC keeps every rendered time and every
# windowing boundary independent of the machine's zone; AQE re-plans joins
# and coalesces or splits skewed shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tillticker", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle per
    partition) or leave it to AQE's coalescing.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it.  It must
    be set on the session (or through ``SparkContext.setCheckpointDir``);
    a machine-local default would lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when
    none is configured, which only a local session may leave out."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            return checkpoint_root(spark)
        spark.sparkContext.setCheckpointDir(fallback)
        try:
            spark.conf.set("spark.checkpoint.dir", fallback)
        except Exception:
            pass  # a core setting may be read-only at run time; the context has it
        root = fallback
    return root.rstrip("/")


def reuse(df):
    """Materialize ``df`` once when several later steps read it.

    With a checkpoint folder configured the rows are written there and the
    lineage is cut, which also survives the loss of executors; without one
    the plan is simply recomputed by each reader.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
