"""Python worker utilities: package distribution, shared files, and size-bounded text batching."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from carehouse.sources.folders import Folder, new_workspace_path

PACKAGE_ARCHIVE = "carehouse-workers.zip"
PORTION_BYTES = 4 * 2**20
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's workers, whether or not it is installed."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive the launcher already distributed.
    if not package_dir.is_dir():
        return
    with _SHIP_LOCK:
        if not any(
            name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_workspace_path(spark, "code"))
            folder.write(PACKAGE_ARCHIVE, _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.path}/{PACKAGE_ARCHIVE}")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a mounted directory, HDFS or object store location."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    if "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def broadcast_file(spark: SparkSession, location: str) -> Broadcast:
    """Broadcast the bytes of a fixed-size file, such as a vocabulary, to every worker."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        return spark.sparkContext.broadcast(stream.read())


def slice_by_bytes(
    texts: pa.Array, batch_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    """Return row slices that each cover about `batch_bytes` of text.

    An oversized text is never split, and may share its slice with a few other rows.
    """
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def make_text_udf(
    spark: SparkSession, func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded batches of non-null text or bytes."""
    ship_package(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(to_object_array(texts[rows])) for rows in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)


def list_offsets(lengths: list[int]) -> pa.Array:
    """Build the offsets of an Arrow list array from its list lengths."""
    return pa.array(np.cumsum([0, *lengths]), pa.int32())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
