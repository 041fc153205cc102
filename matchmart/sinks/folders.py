"""Folder listing and marker file helpers for any Hadoop-compatible file system."""

import secrets
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_entry_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the file and subfolder names that match a glob. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    ]


def list_numbered_folders(
    spark: SparkSession, parent: str, prefix: str
) -> dict[int, str]:
    """Return the `<parent>/<prefix><number>` paths keyed by number, in descending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in list_entry_names(spark, parent)
        if name.startswith(prefix)
    )
    paths_by_number = {
        int(suffix): f"{parent}/{prefix}{suffix}"
        for suffix in suffixes
        if suffix.isdigit()
    }
    return dict(sorted(paths_by_number.items(), reverse=True))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the `_SUCCESS` marker checked by `is_write_complete`.

    A random attempt id isolates its staging folder. Otherwise it would also commit files left by a killed write.
    """
    return df.write.options(
        **{
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed write."""
    fs, marker_path = _resolve_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
