"""Binary files written and read directly by tasks, in a directory shared by all executors.

Files are content-addressed and renamed to their final path only once complete, so task retries are
idempotent. Readers never list the directory. They use a manifest that Spark commits after all tasks
finish, so orphaned files from failed tasks are ignored. Each manifest write attempt uses its own
directory, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128

from tickerloom import files


class CorruptFileError(ValueError):
    """Raised when a file fails format or checksum validation."""


def create_output_folder(
    spark: SparkSession, output_dir: str, manifest_name: str
) -> str:
    """Create an output directory and return its fully qualified path. Fail if it has a committed manifest."""
    if _list_committed_manifests(spark, output_dir, manifest_name):
        raise FileExistsError(f"{output_dir} already holds a finished output")
    files.make_folder(spark, output_dir)
    return files.qualify_path(spark, output_dir)


def write_manifest(manifest_df: DataFrame, output_dir: str, manifest_name: str) -> None:
    """Commit an output by writing the manifest that describes its files."""
    manifest_df.write.parquet(f"{output_dir}/{manifest_name}/{uuid.uuid4().hex}")


def read_manifest(
    spark: SparkSession, output_dir: str, manifest_name: str
) -> DataFrame:
    if not (
        committed_paths := _list_committed_manifests(spark, output_dir, manifest_name)
    ):
        raise FileNotFoundError(f"{output_dir} holds no finished output")
    return spark.read.parquet(committed_paths[0])


def _list_committed_manifests(
    spark: SparkSession, output_dir: str, manifest_name: str
) -> list[str]:
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in files.glob(spark, f"{output_dir}/{manifest_name}/*/_SUCCESS")
    ]


def write_file(output_dir: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Stream chunks to a content-addressed file in ``output_dir`` and return the file name."""
    file_system, path = files.resolve_arrow_path(output_dir)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    hasher = xxh3_128()
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            hasher.update(chunk)
            stream.write(chunk)
    file_name = hasher.hexdigest() + suffix
    file_system.move(temp_path, f"{path}/{file_name}")
    return file_name


def open_file(output_dir: str, file_name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = files.resolve_arrow_path(output_dir)
    return file_system.open_input_file(f"{path}/{file_name}")


def read_tail(file: pa.NativeFile, length: int, skip: int = 0) -> bytes:
    """Read ``length`` bytes ending ``skip`` bytes before the end of the file."""
    if length + skip > file.size():
        raise CorruptFileError("The file is shorter than its footer")
    return file.read_at(length, file.size() - length - skip)
