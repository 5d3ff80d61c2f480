"""Partition and file size tuning based on a job's input size.

A reading takes about 7 bytes on disk, and over ten times that in a sort or a hash table. Spark's
default of 128 MB of input per task therefore exceeds task memory once the tables are large enough
to fill a partition, and from then on every sort and aggregate spills.
"""

from collections.abc import Callable
from functools import wraps
from inspect import signature
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import (
    INITIAL_PARTITIONS_KEY,
    settings_in_force,
    get_shuffle_partitions,
)
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.schemas import RAW_FILE, WAREHOUSE
from gaugehouse.sources.tables import get_table_path

FILE_BYTES_PER_TASK = 8 * 2**20
SHUFFLE_BYTES_PER_TASK = 16 * 2**20
INPUT_BYTES_PER_PARTITION = 6 * 2**20
# Spark estimates table size from file size, which is far too low for data this compressed.
_AUTO_BROADCAST_BYTES = 2**20
# Parquet v2 delta-encodes sorted ids and timestamps.
_PARQUET_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(FILE_BYTES_PER_TASK // 2),
}


def sized_to_input(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run with the settings from :func:`get_settings_for_input_size`.

    The input size covers ``source`` and any ``dump``, ``inbox`` or ``landing`` path. Settings are
    restored on return, so the job must not leave expensive lazy work in the DataFrame it returns.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        bound_args = signature(job).bind(spark, *args, **kwargs).arguments
        paths = [
            bound_args[name]
            for name in ("dump", "inbox", "landing")
            if bound_args.get(name)
        ]
        if bound_args["source"]:
            paths += [
                get_table_path(bound_args["source"], spec.name)
                for spec in (*WAREHOUSE, RAW_FILE)
            ]
        input_bytes = sum(Folder(spark, path).size() for path in paths)
        with settings_in_force(spark, get_settings_for_input_size(spark, input_bytes)):
            return job(spark, *args, **kwargs)

    return wrapper


def get_settings_for_input_size(
    spark: SparkSession, input_bytes: int
) -> dict[str, str]:
    """Return settings that cap partition size and scale the partition count with the input.

    Parquet options already set on the session are preserved, as are any stricter size limits.
    """

    def get_conf_bytes(name: str) -> int:
        raw_value = spark.conf.get(name)
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        return -1 if raw_value.startswith("-") else parse_bytes(raw_value)

    limits = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": FILE_BYTES_PER_TASK // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": _AUTO_BROADCAST_BYTES,
    }
    min_partitions = ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    return {
        **{
            name: spark.conf.get(name, value)
            for name, value in _PARQUET_COMPRESSION_SETTINGS.items()
        },
        **{
            name: str(min(get_conf_bytes(name), limit))
            for name, limit in limits.items()
        },
        INITIAL_PARTITIONS_KEY: str(max(get_shuffle_partitions(spark), min_partitions)),
    }
