from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.inbox import StreamInputDir
from tidetally.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a half-hour offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # The suite runs many short queries, which don't benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Skip checksum files: without its native library, Hadoop spawns a process per local file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("tidetally tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.rows(7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = {name: [] for name in awkward_tables.ARROW_SCHEMAS}
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("empty"), empty_tables, files=1
    )


@pytest.fixture
def job_folders(tmp_path: Path) -> tuple[str, str]:
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def second_inbox(spark: SparkSession, tmp_path: Path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path / "second-inbox")


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
