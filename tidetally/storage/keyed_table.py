"""A Parquet table with one row per key, updated through versioned commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tidetally.storage import folders

# Maps a key's stored row (null for a new key) and its incoming row to the updated column values.
UpdateFunction = Callable[[Column, Column], dict[str, Column]]

_WHOLE, _SINCE = "whole", "since"
_NUM_BUCKETS = 4096
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}
# Compaction stops at a commit larger than this multiple of the newer commits' combined size.
_TIER_RATIO = 2


class KeyedTable:
    """Upserts and deletes on plain Parquet, at a cost proportional to the keys affected.

    A commit is a directory containing either a full snapshot or a delta of changed rows. It becomes
    visible once Spark marks the write as complete. Its files are sorted by a hash of the
    `bucket_by` columns (all keys by default), so a lookup reads only the Parquet pages for its
    buckets. After `compact_after` upserts, the latest commits are compacted, excluding any much
    larger older commit. A commit depends only on lower versions, so retrying it is idempotent.

    Only one writer is supported at a time. It deletes its own superseded commits after
    `keep_merges` compactions or replacements, which gives readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        compact_after: int = 16,
        keep_merges: int = 4,
    ) -> None:
        if keep_merges < 2:
            raise ValueError("a repeated merge needs the commits that it merged")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _bucket int, _version bigint, _deleted boolean"
        )
        self.columns = self._schema.names
        self._compact_after = compact_after
        self._keep_merges = keep_merges
        self._written: set[str] = set()
        self._retired: list[set[str]] = []

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, or the latest version below `before`.

        If `matching` is given, semi-join the result to it on the key columns it contains, which
        must include `bucket_by`. `matching` is evaluated twice.
        """
        return self._rows(self._live_commits(before), matching).select(*self.columns)

    def changes(
        self, updates_df: DataFrame, version: int, update_fn: UpdateFunction
    ) -> DataFrame:
        """Apply `update_fn` to each key's stored and incoming rows and return the changed rows.

        The result includes the stored row as `previous` (null for a new key) and the incoming row
        as `arrival`. `updates_df` must have one row per key. Cache it, as it is read three times.
        """
        stored_df = self.read(before=version, matching=updates_df)
        old_df = stored_df.select(
            *self.keys, struct(*self.columns).alias("previous")
        ).alias("old")
        new_df = updates_df.select(
            *self.keys, struct(*updates_df.columns).alias("arrival")
        ).alias("new")
        # Wrap the row in a generator so that filter pushdown does not evaluate the update twice.
        updated_row = explode(array(struct(*self.columns))).alias("row")
        return (
            new_df.join(old_df, _build_join_conditions(self.keys), "left")
            .select("new.*", "previous")
            .withColumns(update_fn(col("previous"), col("arrival")))
            .select(updated_row, "previous", "arrival")
            .filter(~col("row").eqNullSafe(col("previous")))
            .select("row.*", "previous", "arrival")
        )

    def upsert(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> None:
        """Insert or update rows, deleting those where `deleted` is true. Keys must be unique."""
        changes_df = self._stamped(df, version, deleted)
        live_commits = self._live_commits(version)
        to_compact = (
            live_commits[: self._tier(live_commits)]
            if len(live_commits) > self._compact_after
            else []
        )
        if to_compact:
            changes_df = self._newest(self._stored(to_compact).unionByName(changes_df))
        if to_compact == live_commits:
            self._commit(
                changes_df.filter(~col("_deleted")), version, _WHOLE, to_compact
            )
        else:
            start_version = _parse_commit_version(live_commits[len(to_compact)]) + 1
            self._commit(changes_df, version, f"{_SINCE}-{start_version}", to_compact)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with a full snapshot of `df`."""
        self._commit(
            self._stamped(df, version), version, _WHOLE, self._live_commits(version)
        )

    def next_version(self) -> int:
        """Return the version after the latest complete commit, or 0 if there is none."""
        commits = self._live_commits(None)
        return _parse_commit_version(commits[0]) + 1 if commits else 0

    def _rows(self, commits: list[str], matching: DataFrame | None) -> DataFrame:
        df = self._stored(commits)
        if commits and matching is not None:
            buckets = matching.select(self._bucket()).distinct().collect()
            if len(buckets) < _NUM_BUCKETS:
                buckets_sql = ", ".join(str(bucket) for (bucket,) in buckets)
                df = df.filter(f"_bucket IN ({buckets_sql or 'NULL'})")
            join_keys = [key for key in self.keys if key in matching.columns]
            lookup_df = matching.select(*join_keys).alias("new")
            df = df.alias("old").join(
                lookup_df, _build_join_conditions(join_keys), "left_semi"
            )
        return self._newest(df).filter(~col("_deleted")) if len(commits) > 1 else df

    def _stored(self, commits: list[str]) -> DataFrame:
        paths = [folders.join_path(self.path, commit) for commit in commits]
        return folders.read_parquet(self.spark, self._stored_schema, paths)

    def _bucket(self) -> Column:
        bucket_cols = (
            col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        )
        return pmod(F.hash(*bucket_cols), lit(_NUM_BUCKETS))

    def _stamped(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> DataFrame:
        versioned_df = df.select(
            *self.columns,
            self._bucket().alias("_bucket"),
            lit(version).alias("_version"),
            lit(False if deleted is None else deleted).alias("_deleted"),
        )
        return versioned_df.to(self._stored_schema)

    def _newest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(name, "_version").alias(name) for name in df.drop(*self.keys).columns
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _tier(self, live_commits: list[str]) -> int:
        """Return how many of the latest commits to compact, stopping at a much larger one."""
        sizes = [
            folders.get_size_bytes(self.spark, folders.join_path(self.path, name))
            for name in live_commits
        ]
        for count in range(self._compact_after // 2 + 1, len(sizes)):
            if sizes[count] > _TIER_RATIO * sum(sizes[:count]):
                return count
        return len(sizes)

    def _live_commits(self, before: int | None) -> list[str]:
        """List the complete commits that have not been compacted or replaced, newest first."""
        live_commits = []
        for commit in reversed(folders.entries(self.spark, self.path)):
            in_range = before is None or _parse_commit_version(commit) < before
            if in_range and folders.is_write_complete(
                self.spark, folders.join_path(self.path, commit)
            ):
                live_commits.append(commit)
                if commit.endswith(_WHOLE):
                    break
                before = int(commit.rpartition("-")[2])
        return live_commits

    def _commit(
        self, df: DataFrame, version: int, suffix: str, superseded: list[str]
    ) -> None:
        commit = f"{version:012d}-{suffix}"
        sorted_df = df.sortWithinPartitions("_bucket")
        folders.overwrite_directory(
            sorted_df, folders.join_path(self.path, commit), **_SMALL_PAGE_OPTIONS
        )
        if superseded and commit not in self._written:
            self._retired.append(self._written.intersection(superseded))
        self._written = self._written.difference(superseded) | {commit}
        while len(self._retired) >= self._keep_merges:
            for name in self._retired.pop(0):
                folders.remove(self.spark, folders.join_path(self.path, name))


def add_count(old: Column, new: Column) -> dict[str, Column]:
    """Add the incoming `cnt` to the stored count. Implements `UpdateFunction`."""
    return {"cnt": zeroifnull(old["cnt"]) + new["cnt"]}


def _build_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]


def _parse_commit_version(commit: str) -> int:
    return int(commit.partition("-")[0])
