"""Serving tables stored as Parquet directories, for clusters without a table format that supports MERGE.

Transaction ids are random, so rewriting a table in place would touch every file on every batch. Tables are
therefore merge-on-read: an upsert writes only its own rows as a new *part*, and reads deduplicate by key.
Parts of similar size are compacted as they accumulate. Nothing is overwritten, and a writer deletes only its
own parts: empty ones immediately, and compacted ones after a retention period that lets readers finish.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.ranking import latest_per_key, materialize_latest_per_key
from tillbook.schema import TableSpec
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.table import Batch
from tillbook.storage import MAX_BROADCAST_BYTES, Folder

MAX_PARTS = 16
# Lookups broadcast up to this many keys, so the table is scanned without being shuffled.
MAX_BROADCAST_KEYS = 500_000
# Retention period during which readers can still use a version superseded by a running writer.
READER_SECONDS = 6 * 3600

_SPEC_FILE = "_table.json"
# [writer epoch, *order columns, table version]. The highest value wins; null for rows imported by ``adopt``.
_PRECEDENCE = "_precedence"
_DELETED = "_deleted"
_IS_LIVE = f"{_DELETED} IS NOT TRUE"
_TABLE_VERSION = f"coalesce(element_at({_PRECEDENCE}, -1), 0)"
_ORDER_VALUES = f"slice({_PRECEDENCE}, 2, size({_PRECEDENCE}) - 2)"


@dataclass(frozen=True)
class _TableSnapshot:
    """Table state recorded in one commit log entry."""

    # Part directory -> size in bytes, oldest first.
    parts: dict[str, int] = field(default_factory=dict)
    # Writer -> last committed batch number.
    applied: dict[str, int] = field(default_factory=dict)
    writer: str | None = None
    # Writer epoch, incremented whenever the writer changes.
    turn: int = 0
    last_written: str | None = None


class ParquetTable:
    """A table stored under ``root`` with atomic, idempotent writes.

    Across one writer's batches, the ``order`` columns determine the latest row per key, so the result does not
    depend on batch boundaries. Rows from a later writer replace those from an earlier one. Tables without keys
    are not deduplicated. Parts are sorted by ``sorted_by`` on write, so filters on that column can skip most
    of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        sorted_by: str | None = None,
    ):
        self.spec = spec
        self.root = root
        self._spark = spark
        self._sorted_by = sorted_by
        # Parts written by this instance, with the time each was last referenced by the current snapshot.
        self._own_parts: dict[str, tuple[Folder, float]] = {}
        self._log = CommitLog(spark, root)
        self._folder = Folder(spark, root)
        if not self._folder.holds(_SPEC_FILE):
            self._folder.create_text(_SPEC_FILE, json.dumps(asdict(spec), indent=1))
        elif _read_table_spec(self._folder) != spec:
            raise ValueError(
                f"{root} holds a table with other columns or keys than {spec}"
            )

    @property
    def version(self) -> int:
        """The current table version, incremented on every write."""
        return self._log.latest()[0]

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return self.version == 0

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number committed by ``writer``."""
        return self._latest()[1].applied.get(writer)

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` is already committed."""
        last_committed = self.last_batch(batch.writer)
        return last_committed is not None and batch.number <= last_committed

    def adopt(self, path: str) -> None:
        """Initialize a new table as a shallow clone of the Parquet data at ``path``, which must have unique keys.

        The source files are referenced in place and never modified. They must remain until ``compact`` runs.
        """
        version, state = self._latest()
        if version == 0:
            source = Folder(self._spark, path)
            self._log.commit(
                version + 1, asdict(replace(state, parts={source.uri(): source.size()}))
            )

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, order: Sequence[str] = ()
    ) -> None:
        """See ``Table.upsert``."""
        self.upsert_unique(
            latest_per_key(rows, self.spec.keys, order) if order else rows, batch, order
        )

    def upsert_unique(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        order: Sequence[str] = (),
        delete_where: Column | None = None,
    ) -> None:
        """Upsert rows with unique keys. Rows matching ``delete_where`` are written as tombstones."""
        self._write(rows, batch, order, delete_where, keep_parts=True)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must be distinct."""
        null_columns = {
            name: F.lit(None)
            for name in self.spec.columns
            if name not in self.spec.keys
        }
        self.upsert_unique(keys.withColumns(null_columns), delete_where=F.lit(True))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` to a table without keys, unless ``batch`` is already committed."""
        self.upsert_unique(rows, batch)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, order: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, unless ``batch`` is already committed. Keys must be unique."""
        self._write(rows, batch, order, delete_where=None, keep_parts=False)

    def compact(self) -> None:
        """Compact the table into a single part, so reads need no deduplication."""
        version, state = self._latest()
        self._commit(
            version + 1, replace(state, parts=self._merge(state.parts, start=0)), state
        )

    def read(self, *, with_provenance: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        ``with_provenance`` adds ``table_version``, the version that wrote the row (0 if imported by ``adopt``),
        and ``order_values``, the row's values for the ``order`` columns of that write.
        """
        provenance = [
            F.expr(f"{_TABLE_VERSION} AS table_version"),
            F.expr(f"{_ORDER_VALUES} AS order_values"),
        ]
        return self._visible(
            self._winners(self._latest()[1].parts),
            *(provenance if with_provenance else []),
        )

    def read_settled(
        self, incoming_df: DataFrame | None = None, order: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``read``, but deduplicate eagerly so that multiple actions can reuse the result.

        ``incoming_df`` is deduplicated together with the table but not written. Its rows take precedence over stored
        rows and are ranked by ``order``. The result then also includes its columns and ``is_arriving``.
        """
        parts = list(self._latest()[1].parts)
        df = self._scan(parts)
        needs_dedup = len(parts) > 1 and self.spec.keys
        if incoming_df is None:
            return self._visible(
                materialize_latest_per_key(df, self.spec.keys, [_PRECEDENCE])
                if needs_dedup
                else df
            )
        stored_df = df.withColumn("is_arriving", F.lit(False))
        new_df = incoming_df.withColumn("is_arriving", F.lit(True))
        combined_df = stored_df.unionByName(new_df, allowMissingColumns=True)
        latest_df = materialize_latest_per_key(
            combined_df,
            self.spec.keys,
            ["is_arriving", *order, _PRECEDENCE],
            F.col("is_arriving"),
        )
        return latest_df.where(_IS_LIVE).drop(_PRECEDENCE, _DELETED)

    def read_against(self, version: int, columns: Sequence[str]) -> DataFrame:
        """Return the current rows with change information relative to an earlier ``version``.

        ``before`` is a struct of the row's ``columns`` at that version, or null if the key did not exist.
        ``is_rewritten`` is true if the row has been written since, even with identical values. Requires that
        no keys were deleted in between.
        """
        keys = list(self.spec.keys)
        base_parts = _TableSnapshot(**self._log.entry(version)).parts
        new_parts = {
            part: size
            for part, size in self._latest()[1].parts.items()
            if part not in base_parts
        }
        versions_df = self._scan([*base_parts, *new_parts])
        if sum(new_parts.values()) > MAX_BROADCAST_BYTES:
            return self._compare(versions_df, version, columns)
        changed_keys = F.broadcast(self._scan(list(new_parts)).select(*keys))
        unchanged_columns = (
            F.struct(*columns).alias("before"),
            F.lit(False).alias("is_rewritten"),
        )
        unchanged_df = self._visible(
            self._winners(base_parts).join(changed_keys, keys, "left_anti"),
            *unchanged_columns,
        )
        return self._compare(
            versions_df.join(changed_keys, keys, "left_semi"), version, columns
        ).union(unchanged_df)

    def lookup(self, keys: DataFrame, scan_filter: Column | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which contains some or all of the key columns.

        ``scan_filter`` prunes the scan. If it matches one version of a row, it must match all later versions too.
        ``keys`` may be evaluated twice, so cache it if it is expensive to compute.
        """
        parts = self._latest()[1].parts
        if (
            sum(parts.values()) > MAX_BROADCAST_BYTES
            and keys.count() <= MAX_BROADCAST_KEYS
        ):
            keys = F.broadcast(keys)
        scanned_df = self._scan(list(parts)).where(
            F.lit(True) if scan_filter is None else scan_filter
        )
        matched_df = scanned_df.join(keys, keys.columns, "left_semi")
        return self._visible(
            self._resolve(matched_df) if len(parts) > 1 else matched_df
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        part = self._latest()[1].last_written
        return self._visible(self._scan([part] if part else []))

    def superseded_folders(self) -> list[str]:
        """List data directories that are orphaned or referenced only by older versions.

        Their owner can delete them once no write is in progress and readers of those versions have finished.
        The directory of the last write is always excluded, because a resuming job may need it.
        """
        state = self._latest()[1]
        unreferenced = set(self._folder.names()) - {*state.parts, state.last_written}
        return sorted(
            self._path(name) for name in unreferenced if name.startswith("data-")
        )

    def _latest(self) -> tuple[int, _TableSnapshot]:
        version, entry = self._log.latest()
        return version, _TableSnapshot(**entry)

    def _write(
        self,
        rows: DataFrame,
        batch: Batch | None,
        order: Sequence[str],
        delete_where: Column | None,
        keep_parts: bool,
    ) -> None:
        if batch is not None and self.has(batch):
            return
        version, state = self._latest()
        writer = batch.writer if batch else None
        epoch = state.turn if batch and writer == state.writer else state.turn + 1
        flagged_df = rows.withColumn(
            _DELETED, F.lit(False) if delete_where is None else delete_where
        )
        precedence = ", ".join([f"{epoch}L", *order, f"{version + 1}L"])
        cast_exprs = [
            f"CAST({name} AS {data_type})"
            for name, data_type in self.spec.columns.items()
        ]
        new_part = self._write_part(
            flagged_df.selectExpr(
                *cast_exprs, f"array({precedence}) AS {_PRECEDENCE}", _DELETED
            )
        )
        parts = state.parts | new_part if keep_parts else new_part
        if len(parts) > MAX_PARTS:
            parts = self._merge(parts, _find_compaction_start(list(parts.values())))
        applied = state.applied | {writer: batch.number} if batch else state.applied
        self._commit(
            version + 1,
            _TableSnapshot(parts, applied, writer, epoch, next(iter(new_part), None)),
            state,
        )

    def _commit(
        self, version: int, state: _TableSnapshot, before: _TableSnapshot
    ) -> None:
        self._log.commit(version, asdict(state))
        now = time.monotonic()
        referenced = {
            *state.parts,
            state.last_written,
            *before.parts,
            before.last_written,
        }
        for part, (folder, last_referenced_at) in list(self._own_parts.items()):
            if part in referenced:
                self._own_parts[part] = folder, now
            elif now - last_referenced_at >= READER_SECONDS:
                folder.discard()
                del self._own_parts[part]

    def _write_part(self, rows: DataFrame) -> dict[str, int]:
        """Write a new part and return ``{part: size}``, or an empty dict if there are no rows."""
        part = f"data-{uuid.uuid4().hex}"
        folder = Folder(self._spark, self._path(part))
        folder.create()
        output_df = (
            rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        )
        output_df.write.parquet(self._path(part), mode="append")
        if not (size_bytes := folder.weight()):
            folder.discard()
            return {}
        self._own_parts[part] = folder, time.monotonic()
        return {part: size_bytes}

    def _merge(self, parts: dict[str, int], start: int) -> dict[str, int]:
        """Compact the parts from index ``start`` onward into one and return the updated mapping."""
        part_sizes = list(parts.items())
        merged_df = self._winners(dict(part_sizes[start:]))
        if start == 0:
            merged_df = merged_df.where(_IS_LIVE)
        return dict(part_sizes[:start]) | self._write_part(merged_df)

    def _winners(self, parts: dict[str, int]) -> DataFrame:
        """Return the latest row per key in ``parts``, including tombstones."""
        names = list(parts)
        if len(names) < 2 or not self.spec.keys:
            return self._scan(names)
        keys = list(self.spec.keys)
        delta_parts = {name: parts[name] for name in names[1:]}
        base_df = self._scan(names[:1])
        delta_df = self._scan(names[1:])
        can_broadcast = sum(delta_parts.values()) <= MAX_BROADCAST_BYTES
        changed_keys = (
            F.broadcast(delta_df.select(*keys))
            if can_broadcast
            else delta_df.select(*keys)
        )
        if _is_external_part(names[0]):
            # Rows written to the table always take precedence over rows in the external part.
            updated_df = self._winners(delta_parts)
        elif can_broadcast and parts[names[0]] > MAX_BROADCAST_BYTES:
            updated_df = self._resolve(
                base_df.join(changed_keys, keys, "left_semi").unionByName(delta_df)
            )
        else:
            return self._resolve(base_df.unionByName(delta_df))
        # Downstream filters are pushed through this join to the scan of the base part, which is the largest.
        return updated_df.unionByName(base_df.join(changed_keys, keys, "left_anti"))

    def _compare(
        self, versions_df: DataFrame, version: int, columns: Sequence[str]
    ) -> DataFrame:
        # Keys are unique within each part.
        rank_window = Window.partitionBy(*self.spec.keys).orderBy(F.desc(_PRECEDENCE))
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_rewritten = F.expr(_TABLE_VERSION) > version
        old_row = F.when(
            ~is_rewritten,
            F.struct(F.when(F.expr(_IS_LIVE), F.struct(*columns)).alias("row")),
        )
        ranked_df = versions_df.withColumns(
            {
                "_place": F.row_number().over(rank_window),
                "_old": F.first(old_row, True).over(full_window),
            }
        )
        change_columns = (
            F.col("_old.row").alias("before"),
            is_rewritten.alias("is_rewritten"),
        )
        return self._visible(ranked_df.where("_place = 1"), *change_columns)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.spec.keys, [_PRECEDENCE])

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        schema = f"{self.spec.ddl}, {_PRECEDENCE} array<bigint>, {_DELETED} boolean"
        if not parts:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema)
        # Read the base (oldest) part separately, because external data may use partition directories.
        base_path, *delta_paths = map(self._path, parts)
        return (
            reader.parquet(base_path).unionByName(reader.parquet(*delta_paths))
            if delta_paths
            else reader.parquet(base_path)
        )

    def _visible(self, latest_df: DataFrame, *extra_columns: Column) -> DataFrame:
        return latest_df.where(_IS_LIVE).select(*self.spec.columns, *extra_columns)

    def _path(self, part: str) -> str:
        return part if _is_external_part(part) else f"{self.root}/{part}"


@dataclass(frozen=True)
class ParquetStore:
    """A directory containing one ``ParquetTable`` per subdirectory."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec, sorted_by: str | None = None) -> ParquetTable:
        """Return the table for ``spec``, creating an empty one if it does not exist."""
        return ParquetTable(self.spark, f"{self.root}/{spec.name}", spec, sorted_by)

    def tables(self) -> dict[str, ParquetTable]:
        """Return all tables in the store, keyed by name."""
        folders = [
            Folder(self.spark, f"{self.root}/{name}")
            for name in Folder(self.spark, self.root).names()
        ]
        specs = [
            _read_table_spec(folder) for folder in folders if folder.holds(_SPEC_FILE)
        ]
        return {spec.name: self.table(spec) for spec in specs}

    def writer_name(self) -> str:
        """Return the writer id of the job that stores its state here. It is stable for the directory's lifetime."""
        folder = Folder(self.spark, self.root)
        if not folder.holds("_writer"):
            folder.create_text("_writer", uuid.uuid4().hex)
        return folder.read_text("_writer")


def _read_table_spec(folder: Folder) -> TableSpec:
    metadata = json.loads(folder.read_text(_SPEC_FILE))
    return TableSpec(metadata["name"], metadata["columns"], tuple(metadata["keys"]))


def _is_external_part(part: str) -> bool:
    """Return whether ``part`` is an external path. Managed parts are named relative to the table root."""
    return "/" in part


def _find_compaction_start(sizes: list[int]) -> int:
    """Return the index of the oldest part that is no larger than all newer parts combined.

    Compacting from there at least doubles the size of a row's part, which limits write amplification.
    """
    candidates = (
        start for start, size in enumerate(sizes) if size <= sum(sizes[start + 1 :])
    )
    return next(candidates, len(sizes) - 2)
