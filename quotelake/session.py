"""Session helpers: time zone, shared scratch folders and lineage cuts.

All library computations are defined in UTC. Jobs call ``ensure_utc`` so that
``date_format`` and friends render UTC wall time regardless of the host zone.

Scratch output (published tables of a run, lineage cuts) goes under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder; on a cluster a missing setting is an error, because
a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Make the session render and truncate times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When unset on a
    local session, a fresh temporary folder is created and registered; when unset on a
    cluster, raises, since a local folder would not survive executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="quotelake-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/quotelake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so their plans stay small and a lost executor recomputes
    from the checkpoint instead of from the start.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    # Cached while checkpointing, so the plan runs once for both the count and the write.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def local_session(app: str = "quotelake", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (for scripts and tests)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
