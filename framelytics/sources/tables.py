"""Versioned Parquet tables with atomic writes.

Parquet has no transactions, and overwriting a folder in place loses rows if the job fails midway.
Each write is therefore staged in a hidden folder and committed by a single rename to the next version::

    detection_events/version=7/_manifest.json
    detection_events/version=7/change=append/event_date=2025-03-17/part-*.parquet

An append's manifest lists only the folders it adds; a rewrite's manifest lists the full snapshot.
Committed files are never modified or deleted, so readers are isolated from writers;
``unused_folders`` lists those that are safe to delete. The storage must support atomic folder renames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr

from framelytics.functions.times import as_utc, utc_date
from framelytics.runtime import ROW_NUMBER, materialized, numbered, write_parquet
from framelytics.schemas import TableSpec
from framelytics.sources.paths import ManagedFolder, SharedPath

DATE_COLUMN = "event_date"

_MANIFEST = "_manifest.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """The write conflicted with another job's commit. No rows were committed; retry the write."""


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. Tables skip batches that are already committed, making writes idempotent."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Period:
    """The inclusive range of UTC dates that a period overlaps. Open-ended if ``end`` is None."""

    start: datetime
    end: datetime | None = None

    def __contains__(self, day: date) -> bool:
        return as_utc(self.start).date() <= day and (
            self.end is None or day <= as_utc(self.end).date()
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter on the date partition column, if ``df`` has one, to enable partition pruning."""
        if DATE_COLUMN not in df.columns:
            return df
        end_date = as_utc(self.end).date() if self.end else date.max
        return df.filter(col(DATE_COLUMN).between(as_utc(self.start).date(), end_date))


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: Sequence[str] = ()
    attached: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)
    highest_id: int | None = 0

    def holds(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None and self.batches.get(batch.stream_id, -1) >= batch.number
        )

    def folders_of(self, dates: Container[date] | None) -> list[str]:
        """Return the folders that may contain rows for ``dates``."""
        return [
            name
            for name in self.folders
            if dates is None or not (day := _parse_partition_date(name)) or day in dates
        ]


def _parse_partition_date(folder: str) -> date | None:
    day = folder.partition(f"{DATE_COLUMN}=")[2]
    return None if day in ("", _NULL_PARTITION) else date.fromisoformat(day)


@dataclass(frozen=True)
class _PendingCommit:
    """An uncommitted write. ``still_valid`` checks that it does not conflict with a later table snapshot."""

    kind: str
    replaces: set[str]
    assigns_ids: bool
    batch: MicroBatch | None
    still_valid: Callable[[_Manifest], bool]


class ChangeSummary(NamedTuple):
    """Table changes up to ``version``: the affected ``dates`` (None means any) and whether they were append-only."""

    version: int
    dates: set[date] | None
    only_appends: bool


class Table:
    """A versioned table, partitioned by the UTC date of ``spec.divided_by`` if that is set."""

    def __init__(self, spark: SparkSession, location: object, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = SharedPath(spark, location)
        self._newest_seen = _Manifest()

    def version(self) -> int:
        """Return the number of commits so far, or 0 if the table does not exist."""
        return self._manifest().version

    def exists(self) -> bool:
        return self.version() > 0

    def holds(self, batch: MicroBatch | None) -> bool:
        return self._manifest().holds(batch)

    def last_batch(self, stream_id: str) -> int:
        """Return the latest batch number committed for ``stream_id``, or -1 if there is none."""
        return self._manifest().batches.get(stream_id, -1)

    def has_files(self) -> bool:
        manifest = self._manifest()
        return bool(manifest.folders or manifest.attached)

    def dates_of(self, df: DataFrame) -> set[date] | None:
        """Return the distinct partition dates in ``df``, or None if the table is unpartitioned."""
        if not self.spec.divided_by:
            return None
        return {
            day
            for (day,) in df.select(utc_date(self.spec.divided_by)).distinct().collect()
        }

    def read(
        self, dates: Container[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one at ``version``, with ``event_date`` if the table is partitioned.

        ``dates`` only prunes partitions. Attached files are unpartitioned, so also apply a filter
        if rows from other dates must be excluded.
        """
        manifest = self._manifest() if version is None else self._manifest_of(version)
        return self._scan(manifest.folders_of(dates), manifest.attached)

    def read_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Read the rows written after ``version``, from the latest snapshot or the one at ``end_version``."""
        base_folders = set(self._manifest_of(version).folders)
        end_manifest = (
            self._manifest() if end_version is None else self._manifest_of(end_version)
        )
        return self._scan(
            [name for name in end_manifest.folders if name not in base_folders]
        )

    def changes_since(self, version: int) -> ChangeSummary:
        base = self._manifest_of(version)
        current = self._manifest()
        added = set(current.folders) - set(base.folders)
        removed = set(base.folders) - set(current.folders)
        dates = set(map(_parse_partition_date, added | removed))
        if None in dates or list(base.attached) != list(current.attached):
            return ChangeSummary(current.version, None, only_appends=False)
        return ChangeSummary(current.version, dates, only_appends=not removed)

    def stream(
        self, after_version: int = 0, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the rows appended after ``after_version``. Rewritten and attached files are excluded."""
        self.create()
        reader = self.spark.readStream.schema(self._stored_ddl())
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        is_new_append = (col("version") > after_version) & (col("change") == "append")
        return (
            reader.parquet(str(self.location))
            .filter(is_new_append)
            .select(*self.spec.columns)
        )

    def unused_folders(self, keep_versions: int = 100) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` versions, for a retention job to delete."""
        oldest_retained = self._manifest_of(
            max(self.version() - max(keep_versions, 1) + 1, 0)
        )
        pattern = "version=*/change=*" + (
            f"/{DATE_COLUMN}=*" if self.spec.divided_by else ""
        )
        candidates = set(self.location.glob(pattern)) - set(oldest_retained.folders)
        expired = (
            name
            for name in candidates
            if int(name.split("/")[0].removeprefix("version="))
            < oldest_retained.version
        )
        return sorted(f"{self.location}/{name}" for name in expired)

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with self._pending() as staging_dir:
                self._publish(staging_dir, lambda current, _: current)
        return self

    def attach(self, path: str) -> Table:
        """Register existing Parquet files with the table without copying them."""
        if path not in self._manifest().attached:
            with self._pending() as staging_dir:
                self._publish(
                    staging_dir,
                    lambda current, _: replace(
                        current, attached=[*current.attached, path], highest_id=None
                    ),
                )
        return self

    def append(
        self,
        df: DataFrame,
        *,
        assign_ids: bool = False,
        batch: MicroBatch | None = None,
        only_at_version: int | None = None,
    ) -> None:
        """Append ``df``. With ``assign_ids``, rows without an ID get the next available IDs.

        Pass the version that the rows were validated against as ``only_at_version`` to raise
        ``ConcurrentWriteError`` if the table's data has changed since.
        """
        expected = (
            None if only_at_version is None else self._manifest_of(only_at_version)
        )

        def is_unchanged(current: _Manifest) -> bool:
            return expected is None or {*expected.folders, *expected.attached} == {
                *current.folders,
                *current.attached,
            }

        if not self.holds(batch):
            self._write(
                df, _PendingCommit("append", set(), assign_ids, batch, is_unchanged)
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Container[date] | None = None,
        *,
        assign_ids: bool = False,
        batch: MicroBatch | None = None,
        audit: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the rows of ``read(dates)`` with the result of ``transform``. Concurrent appends are preserved.

        ``audit`` receives the existing rows and the staged rows, and can raise to abort the commit.
        """
        base = self._manifest()
        folders = base.folders_of(dates)
        replaced_paths = {*folders, *base.attached}

        def has_only_appends(current: _Manifest) -> bool:
            current_paths = {*current.folders_of(dates), *current.attached}
            return replaced_paths <= current_paths and not any(
                "/change=rewrite" in name for name in current_paths - replaced_paths
            )

        if not base.holds(batch):
            existing_df = self._scan(folders, base.attached).drop(DATE_COLUMN)
            commit = _PendingCommit(
                "rewrite", replaced_paths, assign_ids, batch, has_only_appends
            )
            self._write(
                transform(existing_df), commit, audit and partial(audit, existing_df)
            )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``combine(existing_df, df)``. ``df`` is evaluated once."""
        observation = Observation()
        if self.spec.divided_by:
            df = df.observe(
                observation, collect_set(utc_date(self.spec.divided_by)).alias("dates")
            )
        with materialized(df, self.spark) as new_df:
            dates = set(observation.get["dates"]) if self.spec.divided_by else None
            self.rewrite(
                lambda existing_df: combine(existing_df, new_df), dates, batch=batch
            )

    def upsert(self, df: DataFrame, *, batch: MicroBatch | None = None) -> None:
        """Upsert ``df``, replacing existing rows that have the same natural key."""
        join_keys = list(self.spec.natural_key)
        df = self._conform(df)
        self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, join_keys, "left_anti"
            ).unionByName(new_df),
            batch=batch,
        )

    def with_new_ids(
        self, df: DataFrame, count: int, row_number_column: str = ROW_NUMBER
    ) -> DataFrame:
        """Reserve ``count`` IDs and assign one to each row that has none.

        ``row_number_column`` must hold distinct values below ``count``. If ``df`` already comes from
        ``numbered``, this avoids the extra write that ``assign_ids`` requires.
        """
        if not count:
            return df
        with self._pending() as staging_dir:
            manifest = self._publish(
                staging_dir,
                lambda current, _: replace(
                    current, highest_id=self._highest_id(current) + count
                ),
            )
        id_column = self.spec.id_column
        new_id = col(row_number_column) + (manifest.highest_id - count + 1)
        return df.withColumn(
            id_column,
            coalesce(id_column, new_id) if id_column in df.columns else new_id,
        )

    def _stored_ddl(self) -> str:
        partition_ddl = f", {DATE_COLUMN} date" if self.spec.divided_by else ""
        return f"{self.spec.ddl}, version bigint, change string{partition_ddl}"

    def _with_date(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DATE_COLUMN, utc_date(self.spec.divided_by))
            if self.spec.divided_by
            else df
        )

    def _scan(
        self, folders: Sequence[str], attached_paths: Sequence[str] = ()
    ) -> DataFrame:
        dfs = [
            self._with_date(
                self.spark.read.schema(self.spec.ddl)
                .parquet(path)
                .select(*self.spec.columns)
            )
            for path in attached_paths
        ]
        if folders:
            reader = self.spark.read.schema(self._stored_ddl()).option(
                "basePath", str(self.location)
            )
            dfs.append(
                reader.parquet(*(f"{self.location}/{name}" for name in folders)).drop(
                    "version", "change"
                )
            )
        if not dfs:
            return self._with_date(self._conform(self.spark.range(0).limit(0)))
        return reduce(DataFrame.unionByName, dfs)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of the table schema, filling missing ones with null."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        schema_fields = self.spec.columns.items()
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in schema_fields
            )
        )

    def _write(
        self,
        df: DataFrame,
        commit: _PendingCommit,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        row_numbering = (
            numbered(self._conform(df), self.spark)
            if commit.assigns_ids
            else nullcontext((df, 0))
        )
        with row_numbering as (df, n_ids), self._pending() as staging_dir:
            data_dir = staging_dir / f"change={commit.kind}"
            subfolders, max_written_id = self._write_files(
                self.with_new_ids(df, n_ids), data_dir
            )
            # Null timestamps can only come from attached files, and a rewrite must preserve those rows.
            if commit.kind == "append" and any(
                name.endswith(_NULL_PARTITION) for name in subfolders
            ):
                raise ValueError(
                    f"{self.spec.name}.{self.spec.divided_by} must not be null"
                )
            if audit:
                audit(self.spark.read.schema(self.spec.ddl).parquet(str(data_dir)))

            def update_manifest(current: _Manifest, version_folder: str) -> _Manifest:
                if current.holds(commit.batch) or not commit.still_valid(current):
                    raise ConcurrentWriteError(
                        f"{self.location} changed while it was being written"
                    )
                added = [
                    f"{version_folder}/change={commit.kind}{subfolder}"
                    for subfolder in subfolders
                ]
                return _Manifest(
                    folders=[
                        name for name in current.folders if name not in commit.replaces
                    ]
                    + added,
                    attached=[
                        path for path in current.attached if path not in commit.replaces
                    ],
                    batches=current.batches
                    | dict([commit.batch] if commit.batch else []),
                    highest_id=(
                        None
                        if current.highest_id is None
                        else max(current.highest_id, max_written_id)
                    ),
                )

            if subfolders or commit.replaces or commit.batch or not self.exists():
                self._publish(staging_dir, update_manifest)

    def _write_files(self, df: DataFrame, folder: SharedPath) -> tuple[list[str], int]:
        """Write ``df`` and return the output subfolders and the maximum ID written."""
        spec = self.spec
        df = self._with_date(self._conform(df))
        if spec.divided_by:
            # Rebalancing splits skewed dates across tasks and coalesces small ones to limit the file count.
            df = df.hint("rebalance", DATE_COLUMN).sortWithinPartitions(
                DATE_COLUMN, spec.divided_by
            )
        observation = Observation()
        df = df.observe(
            observation,
            expr("count(*) AS rows"),
            expr(f"max({spec.id_column or 0}) AS highest_id"),
        )
        if spec.divided_by:
            write_parquet(df, folder, DATE_COLUMN)
            subfolders = [
                f"/{name}"
                for name in folder.child_names()
                if name.startswith(DATE_COLUMN)
            ]
        else:
            write_parquet(df, folder)
            subfolders = [""] if observation.get["rows"] else []
        return subfolders, observation.get["highest_id"] or 0

    def _highest_id(self, manifest: _Manifest) -> int:
        """Return the ID high-water mark from the manifest, or scan the table if attaching files invalidated it."""
        if manifest.highest_id is not None:
            return manifest.highest_id
        return (
            self._scan(manifest.folders, manifest.attached)
            .agg(F.max(self.spec.id_column))
            .first()[0]
            or 0
        )

    @contextmanager
    def _pending(self) -> Iterator[ManagedFolder]:
        staging_dir = ManagedFolder(self.location, "_pending")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def _publish(
        self,
        staging_dir: ManagedFolder,
        update_manifest: Callable[[_Manifest, str], _Manifest],
    ) -> _Manifest:
        """Commit ``staging_dir`` as the next version, retrying from the latest manifest if another job commits first."""
        while True:
            current = self._manifest()
            version_folder = f"version={current.version + 1}"
            manifest = replace(
                update_manifest(current, version_folder), version=current.version + 1
            )
            n_existing = len(current.folders)
            is_incremental = list(manifest.folders[:n_existing]) == list(
                current.folders
            )
            entry = (
                replace(manifest, folders=manifest.folders[n_existing:])
                if is_incremental
                else manifest
            )
            content = json.dumps(
                {"schema": self.spec.ddl, "adds": is_incremental, "table": vars(entry)}
            )
            (staging_dir / _MANIFEST).write_bytes(content.encode(), overwrite=True)
            if staging_dir.rename_to(self.location / version_folder):
                self._newest_seen = manifest
                return manifest

    def _manifest_of(self, version: int) -> _Manifest:
        """Reconstruct a snapshot from incremental manifests, reading back to the last rewrite or a cached version."""
        cache, manifests, is_incremental = (
            {0: _Manifest(), (last_seen := self._newest_seen).version: last_seen},
            [],
            True,
        )
        while is_incremental and version not in cache:
            entry = json.loads(
                (self.location / f"version={version}/{_MANIFEST}").read_bytes()
            )
            manifests.append(_Manifest(**entry["table"]))
            version = version - 1
            is_incremental = entry.get("adds", False)
        if is_incremental:
            manifests.append(cache[version])
        return replace(
            manifests[0],
            folders=[
                name for manifest in reversed(manifests) for name in manifest.folders
            ],
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        manifest = self._newest_seen
        version, step = manifest.version, 1
        while step:
            if (self.location / f"version={version + step}").exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != manifest.version:
            manifest = self._newest_seen = self._manifest_of(version)
        return manifest
