"""Replay archived tables into an inbox to rebuild a streaming job's output tables."""

from collections.abc import Iterator, Sequence
from itertools import count
from time import time_ns

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.functions.scalars import is_true
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.versions import get_arrival_order
from gaugehouse.session import map_concurrently
from gaugehouse.sources.folders import Folder, publishing
from gaugehouse.sources.schemas import TableSpec
from gaugehouse.sources.tables import Tables


def replay_to_inbox(
    tables: Tables,
    specs: Sequence[TableSpec],
    path: str,
    num_parts: int,
    preserve_order: bool = False,
) -> Iterator[str]:
    """Copy the tables' rows to an inbox one partition at a time, yielding its path after each.

    Pending partitions are staged under ``path``, so an interrupted replay resumes with the
    remaining ones. With ``preserve_order``, the files within a partition are also ordered by
    arrival and given matching modification times.
    """
    folder = Folder(tables.spark, path)
    if not folder.has("waiting"):
        part_col = _bucket_by_arrival(tables, specs, num_parts)
        with publishing(tables.spark, path) as staging_path:

            def write_partitions(spec: TableSpec) -> None:
                df = tables[spec]
                pending_path = f"{staging_path}/waiting/{spec.name}"
                if preserve_order:
                    df = df.repartitionByRange(*get_arrival_order(spec))
                df.withColumn("part", part_col).write.partitionBy("part").parquet(
                    pending_path
                )
                if preserve_order:
                    _set_ordered_mtimes(Folder(tables.spark, pending_path), num_parts)

            map_concurrently(tables.spark, write_partitions, specs)
    for index in range(num_parts):
        for part_dir in (f"{spec.name}/part={index}" for spec in specs):
            if folder.has(f"waiting/{part_dir}"):
                folder.move(f"waiting/{part_dir}", f"inbox/{part_dir}")
        yield f"{path}/inbox"


def _set_ordered_mtimes(pending_folder: Folder, num_parts: int) -> None:
    """Assign increasing file modification times, ordered by partition and then by writer task."""
    mtimes_ms = count(time_ns() // 1_000_000)
    for part_dir in (f"part={index}" for index in range(num_parts)):
        files = [
            name
            for name in pending_folder.entries(part_dir)
            if name.startswith("part-")
        ]
        for name in sorted(files, key=lambda file: int(file.split("-")[1])):
            pending_folder.set_modified(f"{part_dir}/{name}", next(mtimes_ms))


def _bucket_by_arrival(
    tables: Tables, specs: Sequence[TableSpec], num_parts: int
) -> Column:
    """Assign rows to equal-width buckets by arrival time; null arrival times go in the first.

    Tables without a ``received_at`` column are hash-partitioned by ID.
    """
    df = union_by_name(tables[spec] for spec in specs)
    if "received_at" not in df.columns:
        return F.pmod(F.hash(specs[0].id_column), F.lit(num_parts))
    received_at = F.col("received_at")
    min_time, max_time = df.agg(F.min(received_at), F.max(received_at)).first()
    if min_time is None:
        return F.lit(0)
    bounds = [
        to_timestamp_ntz(min_time + (max_time - min_time) * index / num_parts)
        for index in range(1, num_parts)
    ]
    return sum((is_true(received_at > bound).cast("int") for bound in bounds), F.lit(0))
