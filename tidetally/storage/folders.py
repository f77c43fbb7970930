"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def overwrite_directory(rows: DataFrame, directory: str, **options: str) -> None:
    """Write a batch or commit directory with a `_SUCCESS` marker, overwriting any earlier attempt."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).mode("overwrite").parquet(directory)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `overwrite_directory` has finished writing the directory."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
    return sorted(_list_visible_names(spark, directory))


def list_partition_values(spark: SparkSession, directory: str) -> list[int]:
    """Return the values of a table's `column=<integer>` partitions in ascending order."""
    return sorted(
        int(name.partition("=")[2]) for name in _list_visible_names(spark, directory)
    )


def has_entries(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory exists and has any non-hidden entries."""
    return any(_list_visible_names(spark, directory))


def has_other_entries(spark: SparkSession, directory: str, name: str) -> bool:
    """Return whether the directory has any non-hidden entries other than `name`."""
    return any(entry != name for entry in _list_visible_names(spark, directory))


def create_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within one file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema, or return an empty DataFrame if `paths` is empty."""
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def _list_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith((".", "_")))


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
