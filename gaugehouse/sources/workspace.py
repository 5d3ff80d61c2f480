"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that every executor can access.

    An application's paths share a parent named after its ID, which can be cleaned up when it ends.
    """
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_shared_folder(spark)}/gaugehouse-{app_id}/{prefix}-{uuid4().hex[:12]}"
    )


def materialize(
    df: DataFrame,
    prefix: str,
    session: SparkSession | None = None,
    compression: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates its lineage, so it is computed only once and survives executor loss. It also
    gives the optimizer accurate size statistics. Stateful streams disable adaptive query execution,
    so pass another ``session`` to read a micro-batch back with it enabled. With ``partition_by``,
    later filters on that column benefit from partition pruning.
    """
    session = session or df.sparkSession
    path = new_work_folder(session, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return session.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugehouse-"))
    return sc.getCheckpointDir()
