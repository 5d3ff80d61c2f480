"""Tests for publishing, day-partitioned tables and intermediate storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from gaugehouse.sources.folders import Folder, publishing
from gaugehouse.sources.period_tables import collect_distinct_days, open_reading_table
from gaugehouse.sources.schemas import RAINFALL
from gaugehouse.sources.tables import Tables, write_table
from gaugehouse.sources.workspace import materialize, new_work_folder
from tests.builders import at, rain
from tests.compare import values


def read_file_contents(folder: Path, pattern: str = "*.txt") -> dict[str, str]:
    return {path.name: path.read_text() for path in folder.glob(pattern)}


def publish_texts(spark, folder: Path, **texts: str) -> None:
    with publishing(spark, str(folder)) as staging_dir:
        for name, text in texts.items():
            Path(staging_dir, f"{name}.txt").write_text(text)


@contextmanager
def power_cut(monkeypatch, renames_done: int) -> Iterator[None]:
    """Simulate a crash after ``renames_done`` renames and assert that the block fails."""
    original_move = Folder.move
    allowed_renames = iter(range(renames_done))

    def move_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise OSError("made-up power cut")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move", move_or_fail)
        yield


def test_publish_backs_up_replaced_files_and_preserves_others(spark, tmp_path):
    publish_texts(spark, tmp_path, a="old", b="old")
    publish_texts(spark, tmp_path, b="new", c="new")
    assert read_file_contents(tmp_path) == {
        "a.txt": "old",
        "b.txt": "new",
        "c.txt": "new",
    }
    assert read_file_contents(tmp_path, "_replaced/*/old/*.txt") == {"b.txt": "old"}


def test_incomplete_staged_output_is_not_published(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, str(tmp_path)
    ) as staging_dir:
        Path(staging_dir, "a.txt").write_text("half")
        raise ZeroDivisionError
    publish_texts(spark, tmp_path, b="whole")
    assert read_file_contents(tmp_path) == {"b.txt": "whole"}


@pytest.mark.parametrize("renames_done", range(5))
def test_publish_recovers_from_crash_between_renames(
    spark, tmp_path, monkeypatch, renames_done
):
    publish_texts(spark, tmp_path, a="old", b="old")
    with power_cut(monkeypatch, renames_done):
        publish_texts(spark, tmp_path, a="new", b="new")
    publish_texts(spark, tmp_path, b="newer")
    assert read_file_contents(tmp_path) == {"a.txt": "new", "b.txt": "newer"}


def test_partition_can_be_overwritten_from_itself_or_emptied(spark, network, target):
    rows = [rain(at(0), 1), rain(at(1), 2), rain(at(24), 3), rain(at(48), 4)]
    table = open_reading_table(spark, target, RAINFALL)
    assert table.is_empty() and table.read().isEmpty()
    table.append(Tables(spark, network(rainfall_15min=rows))[RAINFALL])
    days = table.periods()[:2]
    table.replace_periods(table.read(days).filter("rainfall_mm = 2"), days)
    assert values(table.read(), "rainfall_mm") == [2, 4]
    assert values(spark.read.parquet(table.folder.path), "rainfall_mm") == [2, 4]


def test_interrupted_append_completes_without_duplicates(
    spark, network, target, monkeypatch
):
    rows = [rain(at(hour), hour) for hour in (0, 1, 24, 25, 48)]
    source_df = Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    days = collect_distinct_days(source_df, "observed_at")
    table = open_reading_table(spark, target, RAINFALL)
    table.append(source_df.filter("rainfall_mm IN (0, 24)"))
    with power_cut(monkeypatch, renames_done=3):
        table.append_missing(source_df, days)
    table = open_reading_table(spark, target, RAINFALL)
    table.append_missing(source_df, days)
    assert values(table.read(), "rainfall_mm") == [0, 1, 24, 25, 48]


def test_opening_table_completes_interrupted_overwrite(
    spark, network, target, monkeypatch
):
    def overwrite_table(value: int) -> None:
        source_tables = Tables(spark, network(rainfall_15min=[rain(at(0), value)]))
        with publishing(spark, target) as staging_dir:
            write_table(source_tables[RAINFALL], staging_dir, RAINFALL)

    overwrite_table(1)
    with power_cut(monkeypatch, renames_done=1):
        overwrite_table(2)
    assert values(
        open_reading_table(spark, target, RAINFALL).read(), "rainfall_mm"
    ) == [2]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")
