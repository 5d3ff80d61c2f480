"""Folder operations on the cluster's file system, and crash-safe publishing of output.

Output is staged next to its destination and renamed into place once complete. Replaced data is
archived under ``_replaced``: the library deletes nothing, and leaves expiry to the storage's
retention policy. Only one application may write to a folder at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_SWAP_LOCK = RLock()
# Commit marker files: either one marks a staged release as complete and gives its write mode.
_REPLACE = "REPLACE"
_APPEND = "APPEND"


class Folder:
    """A folder on any file system that Spark supports. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self, name: str) -> str:
        """Return an entry's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate(name)).toString()

    def has(self, name: str = ".") -> bool:
        """Return whether an entry exists. Defaults to the folder itself."""
        return self._files.exists(self._locate(name))

    def has_folder(self, name: str) -> bool:
        """Return whether an entry exists and is a folder."""
        return self._files.isDirectory(self._locate(name))

    def entries(self, name: str = ".") -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._locate(name)) if self.has(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total bytes of all files at or under this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._locate(".")).getLength()
            if self.has()
            else 0
        )

    def make(self, name: str = ".") -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._locate(name))

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._locate(name))

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, in milliseconds since the Unix epoch."""
        self._files.setTimes(self._locate(name), epoch_millis, -1)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        destination = self._locate(new_name)
        self._files.mkdirs(destination.getParent())
        if self.has(new_name) or not self._files.rename(
            self._locate(name), destination
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def take_entries(self, path: str) -> None:
        """Create this folder and move in all entries of ``path``, on the same file system."""
        self.make()
        source_folder = Folder(self._spark, path)
        for name in source_folder.entries():
            if not self._files.rename(source_folder._locate(name), self._locate(name)):
                raise OSError(f"cannot move {name} from {path} to {self.path}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@contextmanager
def publishing(spark: SparkSession, path: str, append: bool = False) -> Iterator[str]:
    """Yield an empty staging folder whose entries replace same-named entries in ``path`` on exit.

    The entries may be warehouse tables or a table's daily partitions. With ``append``, a staged
    folder's files are added to the existing folder instead. If the block raises, nothing is
    published. Once it completes, everything is: if the application stops between two renames,
    :func:`finish_publishing` completes the commit before the next write to the folder.
    """
    folder = Folder(spark, path)
    finish_publishing(folder)
    release_dir = (
        f"_incoming/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    )
    folder.make(f"{release_dir}/new")
    yield f"{folder.path}/{release_dir}/new"
    with _SWAP_LOCK:
        folder.mark(f"{release_dir}/{_APPEND if append else _REPLACE}")
        finish_publishing(folder)


def get_stage_scratch_path(staging_path: str, name: str) -> str:
    """Return a path for scratch files that belong to a staged release but are not published."""
    return f"{staging_path.rpartition('/')[0]}/work/{name}"


def finish_publishing(folder: Folder) -> None:
    """Move every staged release with a commit marker into place. Safe to interrupt and retry."""
    with _SWAP_LOCK:
        for release_id in folder.entries("_incoming"):
            release_dir = f"_incoming/{release_id}"
            append = folder.has(f"{release_dir}/{_APPEND}")
            if append or folder.has(f"{release_dir}/{_REPLACE}"):
                for entry in folder.entries(f"{release_dir}/new"):
                    _commit_entry(folder, release_dir, entry, append)
                folder.move(release_dir, f"_replaced/{release_id}")
                logger.info("published release %s in %s", release_id, folder.path)


def _commit_entry(folder: Folder, release_dir: str, entry: str, append: bool) -> None:
    if append and folder.has_folder(entry):
        for child in folder.entries(f"{release_dir}/new/{entry}"):
            _commit_entry(folder, release_dir, f"{entry}/{child}", append)
        return
    if folder.has(entry):
        folder.move(entry, f"{release_dir}/old/{entry}")
    folder.move(f"{release_dir}/new/{entry}", entry)
