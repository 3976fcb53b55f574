"""Upserts and deletes on plain files, for clusters without a table format that supports ``MERGE INTO``."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from gridlume.sources import filesystem

# A commit holds a delta of changed rows, a snapshot of some partitions, or a snapshot of the whole table.
_CHANGES = "changes"
_PARTS = "parts"
_WHOLE = "whole"
_PARTITION_COLUMN = "part_no"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
    "partitionOverwriteMode": "static",
}


class _Commit(NamedTuple):
    version: int
    kind: str


class _PartitionSegment(NamedTuple):
    commit: _Commit
    part: int


class UpsertTable:
    """A merge-on-read table with one row per key, partitioned by an integer expression such as a month index.

    Each write adds one partitioned folder, so its cost scales with the size of the change and it never modifies files
    visible to readers. A commit takes effect once Spark writes its ``_SUCCESS`` marker: an interrupted write is
    invisible, and rewriting a version replaces it, which makes batch replays idempotent. After ``compact_after`` delta
    commits, the next write first compacts only the affected partitions. The partition expression ``part`` must have
    the same value for all rows of a key, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        file_format: str = "parquet",
        compact_after: int = 16,
        part: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._format = file_format
        self._compact_after = compact_after
        self._part = zeroifnull(lit(part)).cast("int")
        self._own = filesystem.CreatedFolderTracker(spark)

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(
            (
                commit.version
                for commit in reversed(self._commits())
                if self._is_complete(commit)
            ),
            None,
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partitions of ``rows``. Each is a folder, so ``part`` must have bounded cardinality."""
        return rows.agg(collect_set(self._part)).first()[0]

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the partitions in ``parts`` and to versions earlier than ``before``."""
        segments = [
            segment
            for segment in self._live_pieces(before)
            if parts is None or segment.part in parts
        ]
        return (
            self._merged(segments).where(~col("_deleted")).select(*self._schema.names)
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the whole table with ``rows``."""
        superseded = self._live_pieces(before=version)
        self._write(rows.withColumn("_deleted", lit(False)), _Commit(version, _WHOLE))
        self._discard_before(version, but=superseded)

    def upsert(
        self, rows: DataFrame, version: int, delete_where: Column | None = None
    ) -> list[int]:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead.

        Returns the affected partitions.
        """
        live_segments = self._live_pieces(before=version)
        deltas = [
            segment for segment in live_segments if segment.commit.kind == _CHANGES
        ]
        if len({segment.commit for segment in deltas}) >= self._compact_after:
            changed_partitions = {segment.part for segment in deltas}
            latest_version = max(deltas).commit.version
            # Carry tombstones forward once, so that an emptied partition still supersedes its older snapshots.
            self._write(
                self._merged(
                    [
                        segment
                        for segment in live_segments
                        if segment.part in changed_partitions
                    ]
                ),
                _Commit(latest_version, _PARTS),
            )
            self._discard_before(latest_version, but=live_segments)
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._write(rows.withColumn("_deleted", is_deleted), _Commit(version, _CHANGES))
        if not self._pieces(previous_commit := _Commit(version - 1, _CHANGES)):
            self._own.discard(self._folder(previous_commit))
        return [segment.part for segment in self._pieces(_Commit(version, _CHANGES))]

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/{commit.version:010d}-{commit.kind}"

    def _piece_folder(self, segment: _PartitionSegment) -> str:
        return f"{self._folder(segment.commit)}/{_PARTITION_COLUMN}={segment.part}"

    def _commits(self) -> list[_Commit]:
        names = (
            name.partition("-") for name in filesystem.children(self._spark, self._path)
        )
        return sorted(_Commit(int(version), kind) for version, _, kind in names)

    def _is_complete(self, commit: _Commit) -> bool:
        return filesystem.exists(self._spark, f"{self._folder(commit)}/_SUCCESS")

    def _pieces(self, commit: _Commit) -> list[_PartitionSegment]:
        names = filesystem.children(self._spark, self._folder(commit))
        return [
            _PartitionSegment(commit, int(name.removeprefix(f"{_PARTITION_COLUMN}=")))
            for name in names
        ]

    def _live_pieces(self, before: int | None) -> list[_PartitionSegment]:
        """Return each partition's latest snapshot and the deltas written since the last compaction."""
        deltas, snapshots = [], {}
        for commit in reversed(self._commits()):
            is_compacted = commit.kind == _CHANGES and snapshots
            if (
                is_compacted
                or (before is not None and commit.version >= before)
                or not self._is_complete(commit)
            ):
                continue
            if commit.kind == _CHANGES:
                deltas += self._pieces(commit)
            else:
                snapshots = {
                    segment.part: segment for segment in self._pieces(commit)
                } | snapshots
            if commit.kind == _WHOLE:
                break
        return [*snapshots.values(), *deltas]

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        metadata_columns = (
            "_deleted",
            lit(commit.version).cast("long").alias("_version"),
            self._part.alias(_PARTITION_COLUMN),
        )
        folder = self._own.claim(self._folder(commit))
        rows.select(*self._schema.names, *metadata_columns).write.save(
            folder, self._format, "overwrite", _PARTITION_COLUMN, **_WRITE_OPTIONS
        )

    def _discard_before(self, version: int, but: list[_PartitionSegment]) -> None:
        """Delete older folders created by this run, except the segments in ``but``, which may still have readers."""
        for commit in self._commits():
            if commit.version < version:
                segments = set(self._pieces(commit))
                if segments.isdisjoint(but):
                    self._own.discard(self._folder(commit))
                for segment in segments.difference(but):
                    self._own.discard(self._piece_folder(segment))

    def _scan(self, segments: list[_PartitionSegment]) -> DataFrame:
        storage_schema = (
            StructType(list(self._schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        return self._spark.read.load(
            [self._piece_folder(segment) for segment in segments],
            self._format,
            storage_schema,
        )

    def _merged(self, segments: list[_PartitionSegment]) -> DataFrame:
        """Return the latest row per key, including the deltas' ``_deleted`` tombstones. Only deltas are aggregated."""
        deltas = [segment for segment in segments if segment.commit.kind == _CHANGES]
        changed_partitions = {segment.part for segment in deltas}
        snapshots = [segment for segment in segments if segment.commit.kind != _CHANGES]

        def read_active_rows(snapshot_segments: list[_PartitionSegment]) -> DataFrame:
            return (
                self._scan(snapshot_segments).where(~col("_deleted")).drop("_version")
            )

        delta_df = self._scan(deltas)
        merged_df = delta_df.drop("_version")
        if len(deltas) > len(changed_partitions):
            values = struct(*merged_df.drop(*self._keys).columns)
            latest_df = delta_df.groupBy(*self._keys).agg(
                max_by(values, "_version").alias("newest")
            )
            merged_df = latest_df.select(*self._keys, "newest.*")
        if changed_snapshots := [
            segment for segment in snapshots if segment.part in changed_partitions
        ]:
            snapshot_df = read_active_rows(changed_snapshots)
            merged_df = merged_df.unionByName(
                snapshot_df.join(
                    delta_df,
                    [snapshot_df[k].eqNullSafe(delta_df[k]) for k in self._keys],
                    "left_anti",
                )
            )
        if unchanged_snapshots := [
            segment for segment in snapshots if segment.part not in changed_partitions
        ]:
            merged_df = merged_df.unionByName(read_active_rows(unchanged_snapshots))
        return merged_df
