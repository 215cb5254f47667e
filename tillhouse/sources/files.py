"""File and directory operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from datetime import datetime, timezone
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches part files, partition directories, markers and logs, checksums, and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.+|.+=.*|_.+|\..+\.crc|\.spark-staging-.+")

# Directory name prefixes for a version being written and a version that has been replaced.
_VERSION_PREFIXES = ("staged-", "replaced-")


class SourceMissingError(FileNotFoundError):
    """An input that a job needs does not exist."""


class UnsafeOverwriteError(FileExistsError):
    """Raised when an output path contains files that must not be overwritten."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names Spark would read in a directory, or the name of a single file."""
    return [
        name for name in _list_names(spark, path) if not name.startswith(("_", "."))
    ]


def require_source(spark: SparkSession, path: str) -> None:
    """Raise ``SourceMissingError`` if ``path`` is missing or has no entries visible to Spark."""
    if not list_visible_names(spark, path):
        raise SourceMissingError(f"The source {path} does not exist or holds no files")


def require_replaceable(path: str, rows: DataFrame) -> None:
    """Raise ``UnsafeOverwriteError`` if ``path`` contains non-Spark files or inputs of ``rows``.

    This prevents a mistyped path from replacing a directory that is not a table.
    """
    names = _list_names(rows.sparkSession, path)
    for name in names:
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise UnsafeOverwriteError(
                f"Refusing to overwrite {path}: Spark did not write {name}"
            )
    if names:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        target_dir = fs.makeQualified(hadoop_path).toString()
        if any(
            _normalise_uri(file).startswith(f"{target_dir}/")
            for file in rows.inputFiles()
        ):
            raise UnsafeOverwriteError(
                f"Refusing to overwrite {path} with rows read from it"
            )


@contextmanager
def replacing(path: str, rows: DataFrame) -> Iterator[str]:
    """Yield a staging path for writing ``rows``, and move it to ``path`` on success.

    During the write, existing data stays readable and a new ``path`` is not yet visible. Replaced
    data is archived alongside the table (see :func:`list_previous_versions`); output from previous
    runs is never deleted here.
    """
    require_replaceable(path, rows)
    spark = rows.sparkSession
    version_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging_path, backup_path = (
        f"{_versions_folder(spark, path)}/{prefix}{version_id}"
        for prefix in _VERSION_PREFIXES
    )
    try:
        yield staging_path
    except BaseException:
        remove_working_folder(spark, staging_path)
        raise
    if target_existed := exists(spark, path):
        rename(spark, path, backup_path)
    try:
        rename(spark, staging_path, path)
    except BaseException:
        if target_existed:
            rename(spark, backup_path, path)
        raise


def retry_safe_write(path: str, rows: DataFrame) -> AbstractContextManager[str]:
    """Return a write context for a directory that is not read until its writer commits it.

    The first attempt writes in place to avoid a rename. Retries are staged via :func:`replacing`.
    """
    return (
        replacing(path, rows) if exists(rows.sparkSession, path) else nullcontext(path)
    )


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """List the archived versions of ``path``, oldest first. A retention job may delete these."""
    versions_dir = _versions_folder(spark, path)
    return [
        f"{versions_dir}/{name}"
        for name in _list_names(spark, versions_dir)
        if name.startswith(_VERSION_PREFIXES[1])
    ]


def _versions_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return f"{hadoop_path.getParent().toString().rstrip('/')}/_versions/{hadoop_path.getName()}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to an unused path, creating parent directories as needed."""
    fs, target_path = resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"Could not move {path} to {new_path}")


def remove_working_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory. Use only on paths that this run created."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def concatenate_files(
    spark: SparkSession, header: str, part_files: Iterable[str], path: str
) -> None:
    """Write ``header`` followed by all ``part_files`` to one file, using a small copy buffer."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(header.encode())
        for part_file in part_files:
            part_fs, part_path = resolve_hadoop_path(spark, part_file)
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def _normalise_uri(uri: str) -> str:
    """Convert a file URI to Hadoop's path string format."""
    return unquote(uri).replace(":///", ":/", 1)


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a string that changes when a table is rewritten or loses files, or None if missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    success_marker = hadoop_path.suffix("/_SUCCESS")
    status = fs.getFileStatus(
        success_marker if fs.exists(success_marker) else hadoop_path
    )
    return (
        f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
    )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
