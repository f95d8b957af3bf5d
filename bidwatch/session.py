"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder named by ``spark.checkpoint.dir``. On a cluster that is a shared
location every executor can reach; it is read from the session and never
invented here.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution (runtime coalescing and skew-join splits)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails when unset."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that keep intermediate tables"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one intermediate."""
    return f"{checkpoint_dir(spark)}/bidwatch/{name}-{uuid.uuid4().hex}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """A fresh location that a job's lazy result still reads; deleted when Python ends."""
    path = scratch_path(spark, name)
    atexit.register(delete_own, spark, path)
    return path


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(spark))


def keep(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Cuts the lineage (and the plan) of iterative or multi-pass jobs; lost
    executors re-read the checkpoint instead of recomputing its inputs.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a large table that a job reads several times to the shared folder; deleted when Python ends.

    Unlike a checkpoint it is compressed and kept by column, so it takes a
    fraction of the disk and each pass reads only the columns it needs.
    """
    path = lasting_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, written to the shared folder.

    A saved table cuts lineage: an executor lost later costs only a re-read.
    Leaving the ``with`` block deletes what the block saved; tables saved with
    ``last=True``, which the job's lazy result still reads, go when Python ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def save(self, df: DataFrame, name: str, last: bool = False) -> DataFrame:
        path = lasting_path(self.spark, name) if last else scratch_path(self.spark, name)
        if not last:
            self.paths.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in self.paths:
            delete_own(self.spark, path)
        self.paths.clear()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a location that ``scratch_path`` made in this run, if Spark still runs."""
    sc = spark.sparkContext
    if sc._jsc is None:
        return
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(sc._jsc.hadoopConfiguration()).delete(where, True)
