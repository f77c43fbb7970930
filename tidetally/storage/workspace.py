"""Working folders on the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidetally.session import configured
from tidetally.storage.folders import join_path, remove

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MERGE_SMALL_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SCRATCH: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)

P = ParamSpec("P")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing else uses, inside the folder that `spark.checkpoint.dir` names."""
    application = f"tidetally-{spark.sparkContext.applicationId}"
    return join_path(
        _get_shared_dir(spark), application, f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once into a table on shared storage, and read them from there.

    This cuts the lineage, outlives any executor, and shows the optimiser the rows' true size.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession, "table")
    if scratch := _SCRATCH.get():
        scratch.callback(remove, spark, folder)
    return save(rows, folder)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Remove the tables that `materialize` writes within a block, once the block ends.

    Whatever outlives the block must have been stored in another way, such as by `save`.
    """
    with ExitStack() as scratch:
        scratch.callback(_SCRATCH.reset, _SCRATCH.set(scratch))
        yield


def tidied(query: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a query of many passes store its result, and remove the tables of its passes."""

    @wraps(query)
    def run(*arguments: P.args, **options: P.kwargs) -> DataFrame:
        with scratch_tables():
            result = query(*arguments, **options)
            return save(result, new_scratch_path(result.sparkSession, query.__name__))

    return run


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """`materialize`, and some aggregates of the rows that are taken while they are written."""
    observation = Observation()
    named = (measure.alias(name) for name, measure in measures.items())
    return materialize(rows.observe(observation, *named)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors for the length of a block. Lost parts are computed again."""
    with configured(rows.sparkSession, _MERGE_SMALL_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it as read back. An existing path is an error."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared:
        return shared
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidetally-", ignore_cleanup_errors=True)
