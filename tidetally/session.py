"""Spark session setup and helpers for tuning partition counts and task sizes."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SIZES = ("spark.sql.files.maxPartitionBytes", _SHUFFLE_TASK_SIZE)
_SMALL_TASK_BYTES = 8 * 2**20
_PARTITIONS_PER_CORE, _MAX_PARTITIONS = 64, 16_384
_SPARK_DEFAULT_PARTITIONS = 200
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    return (
        int(num_partitions) if num_partitions else spark.sparkContext.defaultParallelism
    )


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap task size, so larger inputs produce more tasks.

    Spark sizes tasks by compressed bytes, but short rows take tens of times more memory in a hash
    table or sort. Shuffles start with many partitions, and AQE coalesces the small ones. Existing
    session settings are kept if they specify smaller tasks or more partitions.
    """
    min_partitions = min(
        _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism, _MAX_PARTITIONS
    )
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )
    sizes = {
        key: str(min(_parse_bytes(spark.conf.get(key)), _SMALL_TASK_BYTES))
        for key in _TASK_SIZES
    }
    return {**sizes, _INITIAL_PARTITIONS: str(max(min_partitions, current_partitions))}


def fanout_settings(spark: SparkSession, fanout: int) -> dict[str, str]:
    """Return settings that preserve task size when rebalanced rows are replicated `fanout` times.

    This splits large partitions more finely, including any low-volume keys in them. To limit how
    many such keys are split, the shuffle starts with at least Spark's default partition count.
    """
    target_bytes = max(_parse_bytes(spark.conf.get(_SHUFFLE_TASK_SIZE)) // fanout, 1)
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    )
    num_partitions = max(current_partitions, _SPARK_DEFAULT_PARTITIONS)
    return {
        _SHUFFLE_TASK_SIZE: str(target_bytes),
        _INITIAL_PARTITIONS: str(num_partitions),
    }


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' `PYTHONPATH`.

    This is enough on a single machine. On a cluster, install the library or use `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def in_small_tasks(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply `small_task_settings` to a query that materializes its intermediate and final results."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with configured(spark, small_task_settings(spark)):
            return query(spark, *args, **kwargs)

    return wrapper


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as `64MB` or `16k`, into bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
