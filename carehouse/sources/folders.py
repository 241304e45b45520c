"""Directory operations on any Hadoop-compatible file system, and shared scratch storage."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet v2 pages delta-encode integers, so sequential values take almost no space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Folder:
    """A directory that may not exist yet. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(path)
        self._files = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(raw_path)
        # Fully qualified, because a catalog resolves relative paths against its own directory.
        self.path: str = self._root.toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the names of files and subdirectories, non-recursively."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of a file or directory, by default this directory."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def files(self) -> list[str]:
        """Recursively list relative file paths, excluding `_SUCCESS` markers."""
        if not self._files.exists(self._root):
            raise FileNotFoundError(f"there is no folder {self.path}")
        file_paths, pending_dirs = [], [("", self._root)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            statuses = self._files.listStatus(directory)
            is_leaf_dir = (
                self._files.getContentSummary(directory).getDirectoryCount() <= 1
            )
            for index, name in enumerate(self._names_of(statuses)):
                if not is_leaf_dir and statuses[index].isDirectory():
                    pending_dirs.append((f"{prefix}{name}/", statuses[index].getPath()))
                elif name != "_SUCCESS":
                    file_paths.append(prefix + name)
        return sorted(file_paths)

    def _names_of(self, statuses: Sequence) -> list[str]:
        """Fetch the names in a listing in bulk, avoiding a JVM round trip per entry."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._hadoop_path(self._root, name))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        source = self._hadoop_path(self._root, old_name)
        target = self._hadoop_path(self._root, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then commit it by renaming it to `name` on success."""
        staging_name = f"_pending/{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.rename(staging_name, name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, for data that must survive executor loss.

    If none is configured, a local session uses a temporary directory that is removed on exit.
    Other cluster nodes could not access such a directory, so clusters require the setting.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="carehouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/carehouse/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Checkpoint `rows` as Parquet, enabling column pruning and accurate size statistics.

    `compact` trades a slightly slower write for much smaller files.
    """
    path = new_workspace_path(rows.sparkSession, "step")
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within a `with` block, giving the optimizer accurate size statistics.

    The data is unpersisted on exit. Partitions lost to an executor failure are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
