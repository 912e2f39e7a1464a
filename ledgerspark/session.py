"""Session helpers: recommended settings and shared output folders.

Output and lineage-cutting tables go under the folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set runtime options the library's plans are tuned for.

    The time zone is pinned to UTC so that ``loaded_at`` instants and month
    boundaries do not depend on where a job runs.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext first and from ``spark.checkpoint.dir`` second.
    Raises when neither is set, because a machine-local fallback would lose
    data when an executor goes away.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store path) before running ledger jobs"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ledgerspark/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Used where one intermediate feeds several consumers: the written table
    cuts lineage, so a lost executor re-reads files instead of recomputing
    the whole upstream plan.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared checkpoint folder.

    For a small intermediate (an aggregate per member or per series) that
    several branches of one plan read: the branches read the checkpoint
    instead of each recomputing the ledger pipeline below it, and a lost
    executor re-reads the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
