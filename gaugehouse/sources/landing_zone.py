"""The landing zone as a folder: ``raw/<feed_code>/<dataset_id>.<any>`` and ``manifest.csv``.

Spark's file readers pass over empty files and names that begin with ``_`` or ``.``. An audit must
see those too, so tasks list and read the folder through Arrow's file systems instead.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.frames import spread
from gaugehouse.sources.csv_files import read_csv
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import HELD_FILE, MANIFEST, RAW_FILE
from gaugehouse.sources.tables import Tables, create_empty_df, publish_table
from gaugehouse.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row must be under 2 GiB, and decoding can triple a file's size.
MAX_FILE_BYTES = 512 << 20
_BATCH_BYTES = 16 << 20
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc")


def open_landing_tables(
    spark: SparkSession,
    source: str,
    landing: str | None = None,
    target: str | None = None,
) -> Tables:
    """Open the source tables, reading the raw files and manifest from ``landing`` if given.

    Oversized files and files with duplicate ids are skipped and listed in the ``held_files``
    table, which is also published to the quarantine of ``target`` if given.
    """
    if landing is None:
        return Tables(
            spark, source, {HELD_FILE: create_empty_df(spark, HELD_FILE.schema)}
        )
    raw = Folder(spark, f"{landing}/raw")
    if not raw.has():
        raise FileNotFoundError(f"{landing} has no folder named raw")
    files_df = materialize(list_files(spark, raw), "landed-files")
    readable_df = spread(files_df.filter("reason IS NULL"), "path")
    landing_tables = {
        RAW_FILE: readable_df.mapInArrow(
            partial(_read, raw.full_path(".")), RAW_FILE.schema
        ),
        HELD_FILE: files_df.filter("reason IS NOT NULL").select(HELD_FILE.columns),
        MANIFEST: read_csv(spark, f"{landing}/manifest.csv", MANIFEST.schema),
    }
    if target:
        publish_table(
            landing_tables[HELD_FILE], get_quarantine_folder(target), HELD_FILE.name
        )
    return Tables(spark, source, landing_tables)


def list_files(spark: SparkSession, raw: Folder) -> DataFrame:
    """List every file in the feed folders, with a ``reason`` if it must be quarantined."""
    feeds_df = spark.createDataFrame(
        pa.table({"name": pa.array(raw.entries(), pa.string())})
    )
    files_df = spread(feeds_df).mapInArrow(
        partial(_list_file_batches, raw.full_path(".")),
        "dataset_id string, feed_code string, path string, byte_count bigint",
    )
    reject_conditions = {
        "id_collision": F.count("*").over(Window.partitionBy("dataset_id")) > 1,
        "too_large": F.col("byte_count") > MAX_FILE_BYTES,
    }
    return files_df.withColumn("reason", first_matching_label(reject_conditions))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.removeprefix("file:"))


def _list_file_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        feed_info = fs.get_file_info(f"{root}/{name}")
        entries = (
            [feed_info]
            if feed_info.is_file
            else fs.get_file_info(FileSelector(feed_info.path, False, True))
        )
        data_files = [
            (PurePosixPath(entry.path), entry.size)
            for entry in entries
            if entry.is_file and not _CHECKSUM_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        if data_files:
            columns = zip(
                *(
                    (path.stem, path.parent.name, str(path), size)
                    for path, size in data_files
                )
            )
            column_names = ["dataset_id", "feed_code", "path", "byte_count"]
            yield pa.record_batch(list(map(pa.array, columns)), column_names)


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, _ = _resolve_filesystem(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), 1):
            with fs.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                metadata = batch.select(["dataset_id", "feed_code"])[
                    files_read - len(contents) : files_read
                ]
                yield metadata.append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
