"""A merge-on-read table with one current row per key, maintained through batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.operators.bounded import (
    collect_distinct_values,
    isin_null_safe,
    build_id_filter,
)
from medlattice.operators.grouping import union_all
from medlattice.operators.versions import latest_per_key, upsert_by_version
from medlattice.sources.store import Store

MAX_PENDING_BATCHES = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table in which the current row for each ``key`` is the one with the highest ``version`` columns.

    The highest version takes precedence, so upserts are idempotent and order-independent. Each batch is appended to a
    pending table, so write cost scales with the batch rather than the base table, and readers see it immediately.
    Columns omitted from a batch keep their stored values. Set ``sorted_by`` to the column used for lookups
    to enable data skipping through Parquet statistics.
    """

    store: Store
    name: str
    key: str
    version: tuple[str, ...]
    partition_by: str | None = None
    sorted_by: str | None = None

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def exists(self) -> bool:
        return self.name in self.store

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the table. The rows must have unique keys."""
        with self.store.transaction():
            self.store.replace(self.name, self._in_order(rows), self.partition_by)
            self.store.withdraw(self._pending)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys and update existing keys where the incoming version is newer."""
        if not self.exists():
            self.create(self._latest(changes_df))
            return
        self.store.append(self._pending, self._in_order(self._latest(changes_df)))
        if len(self.store.folders(self._pending)) > MAX_PENDING_BATCHES:
            self._consolidate()

    def read(self) -> DataFrame:
        return self._current(lambda rows: rows)

    def lookup(self, ids_df: DataFrame) -> DataFrame:
        """Return current rows matching the single ID column of ``ids_df``, which must be stable across versions."""
        return self._current(build_id_filter(ids_df))

    def stored_versions(self) -> DataFrame:
        """Return all stored rows, even superseded ones. Unlike with ``read``, filters on any column can skip files."""
        return union_all(
            self.store.read(name)
            for name in (self.name, self._pending)
            if name in self.store
        )

    def compact(self) -> None:
        """Merge pending batches into the base table, rewriting only the old and new partitions of changed rows."""
        if self._pending not in self.store:
            return
        if not self.partition_by:
            self.create(self.read())
            return
        base_df = self.store.read(self.name)
        pending_df = self.store.read(self._pending)
        matched_df = base_df.join(pending_df, self.key, "left_semi").select(
            self.partition_by
        )
        partitions = collect_distinct_values(
            matched_df.union(pending_df.select(self.partition_by)), self.partition_by
        )
        affected_df = base_df.filter(
            isin_null_safe(F.col(self.partition_by), partitions)
        )
        with self.store.transaction():
            self.store.replace_partitions(
                self.name, partitions, self._merge(affected_df, pending_df)
            )
            self.store.withdraw(self._pending)

    def _consolidate(self) -> None:
        """Merge the smaller pending batches, or compact once the total pending size reaches the base table's size."""
        sizes = self.store.folder_sizes(self._pending)
        if sum(sizes.values()) >= sum(self.store.folder_sizes(self.name).values()):
            self.compact()
        else:
            smallest_folders = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
            self.store.rewrite_folders(
                self._pending,
                smallest_folders,
                lambda rows: self._in_order(self._latest(rows)),
            )

    def _current(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_df = row_filter(self.store.read(self.name))
        if self._pending not in self.store:
            return base_df
        return self._merge(base_df, row_filter(self.store.read(self._pending)))

    def _merge(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        return upsert_by_version(base_df, pending_df, self.key, self.version)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.version)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(self.sorted_by, self.key) if self.sorted_by else rows
