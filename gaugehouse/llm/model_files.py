"""Persistence for fitted models, so they can be reused in later applications and on other corpora.

A model is a directory containing ``arrays.parquet``, which stores its bounded-size parts in NumPy's
``.npy`` format, and one Parquet table for each part that grows with the corpus. Nothing is pickled,
and all I/O goes through Spark, so any file system that Spark can write to is supported.
"""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from gaugehouse.sources.folders import publishing


def write_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    arrays: Mapping[str, ArrayLike],
    **tables: DataFrame,
) -> None:
    """Write a model of the given ``kind``, publishing it only once all parts are written."""
    rows = [
        {"kind": kind, "name": name, "npy": _to_npy_bytes(array)}
        for name, array in arrays.items()
    ]
    tables["arrays"] = spark.createDataFrame(pa.Table.from_pylist(rows))
    with publishing(spark, folder) as staging_dir:
        for name, table in tables.items():
            table.write.parquet(f"{staging_dir}/{name}.parquet", compression="zstd")


def read_arrays(spark: SparkSession, folder: str, kind: str) -> dict[str, np.ndarray]:
    """Return a saved model's arrays by name. Raise ``ValueError`` if ``kind`` does not match."""
    rows = read_model_table(spark, folder, "arrays").collect()
    if {row.kind for row in rows} != {kind}:
        raise ValueError(f"{folder} holds no {kind}")
    return {row.name: np.load(BytesIO(row.npy), allow_pickle=False) for row in rows}


def read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of a saved model's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _to_npy_bytes(array: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
