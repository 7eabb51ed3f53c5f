"""Storage for result tables with atomic multi-table commits.

Every write goes to a new directory, and a numbered commit file then lists the directories that make up each table.
Readers use the latest commit, so a job that fails partway leaves the previous results readable, and a
rerun replaces them without creating duplicates. A store supports only one writer at a time::

    <root>/commits/m0000/k000/0000000007.json
    <root>/<table>/write_id=<id>/[<column>=<value>/]part-*.parquet
"""

import copy
import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medlattice.sources.filesystem import Location, OwnFolder
from medlattice.sources.formats import format_options

# Retain the data of the last few commits so that in-flight readers can finish.
RETAINED_COMMITS = 10

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store:
    """The tables under a root directory, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        commit_path = self._latest_commit("commits")
        self._commit_no = (
            int(commit_path.rpartition("/")[2].removesuffix(".json"))
            if commit_path
            else 0
        )
        self._state = (
            json.loads(self._at(commit_path).read_text())
            if commit_path
            else {"tables": {}, "notes": {}}
        )
        self._own_folders: dict[str, OwnFolder] = {}
        self._recent_folders: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)
        self._in_transaction = False

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as the last applied batch."""
        return self._state["notes"]

    def folders(self, table: str) -> list[str]:
        """Return the table's data directories, for use by external readers."""
        return [f"{self.root}/{folder}" for folder in self._entry(table)["folders"]]

    def folder_sizes(self, table: str) -> dict[str, int]:
        return {
            folder: Location(self.spark, folder).size()
            for folder in self.folders(table)
        }

    def read(self, table: str, folders: Sequence[str] = ()) -> DataFrame:
        """Read the table, optionally restricted to ``folders``."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.format(entry["format"]).options(
            **format_options(entry["format"])
        )
        reader = reader.schema(StructType(list(schema)).add(_WRITE_ID, "string"))
        rows = reader.option("basePath", f"{self.root}/{table}").load(
            list(folders) or self.folders(table)
        )
        return rows.select(*schema.names)

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Commit all changes made inside the block atomically, or roll them back on failure.

        Changes made outside a transaction are committed individually.
        """
        if self._in_transaction:
            yield self
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield self
            version = f"{self._commit_no + 1:010d}"
            self._at(
                f"commits/m{version[:4]}/k{version[4:7]}/{version}.json"
            ).create_text(json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False
        self._commit_no += 1
        self._delete_own_superseded_folders()

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create or overwrite the table."""
        entry = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "partition_by": partition_by,
        }
        with self.transaction():
            self._state["tables"][table] = entry
            entry["folders"] = self._write(table, rows)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        if table not in self:
            self.replace(table, rows)
            return
        with self.transaction():
            self._entry(table)["folders"] += self._write(table, rows)

    def replace_partitions(
        self, table: str, partition_values: Iterable[date | int | None], rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``. Files in other partitions are left unchanged."""
        with self.transaction():
            entry = self._entry(table)
            replaced = {
                _NULL_PARTITION if value is None else str(value)
                for value in partition_values
            }
            retained_folders = [
                folder
                for folder in entry["folders"]
                if folder.rpartition("=")[2] not in replaced
            ]
            entry["folders"] = retained_folders + self._write(table, rows)

    def rewrite_folders(
        self,
        table: str,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace ``folders`` with a single directory containing their transformed rows."""
        with self.transaction():
            entry = self._entry(table)
            retained_folders = [
                folder
                for folder in entry["folders"]
                if f"{self.root}/{folder}" not in folders
            ]
            entry["folders"] = retained_folders + self._write(
                table, transform(self.read(table, folders))
            )

    def withdraw(self, table: str) -> None:
        """Drop the table from the store's metadata, if it exists."""
        with self.transaction():
            self._state["tables"].pop(table, None)

    def superseded_folders(self) -> list[str]:
        """Return the data directories that the latest commit does not reference.

        A run deletes only its own output, so directories from earlier runs are left to a retention policy.
        """
        all_folders = {
            f"{table}/{name}"
            for table in Location(self.spark, self.root).children()
            for name in self._at(table).children()
            if name.startswith(f"{_WRITE_ID}=")
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(all_folders - self._folders_in_use())
        ]

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative_path}")

    def _latest_commit(self, folder: str) -> str | None:
        """Find the latest commit file. Sharding by millions and thousands limits each listing to 1,000 entries."""
        paths = (f"{folder}/{name}" for name in reversed(self._at(folder).children()))
        commits = (
            path if path.endswith(".json") else self._latest_commit(path)
            for path in paths
        )
        return next(filter(None, commits), None)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise LookupError(f"No table {table!r} has been published in {self.root}")
        return self._state["tables"][table]

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        entry = self._entry(table)
        file_format = entry["format"]
        partition_by = entry["partition_by"]
        columns = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(entry["schema"])
        }
        if dict(rows.dtypes) != columns:
            raise ValueError(
                f"The table {table!r} has the columns {columns}, not {dict(rows.dtypes)}"
            )
        folder = f"{table}/{_WRITE_ID}={uuid.uuid4().hex}"
        self._own_folders[folder] = self._at(folder).create_folder()
        if partition_by:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
            rows = rows.hint("rebalance", partition_by)
        writer = (
            rows.select(*columns)
            .write.format(file_format)
            .options(**format_options(file_format))
        )
        writer.save(f"{self.root}/{folder}", mode="append", partitionBy=partition_by)
        return (
            [f"{folder}/{name}" for name in self._at(folder).children()]
            if partition_by
            else [folder]
        )

    def _folders_in_use(self) -> set[str]:
        entries = self._state["tables"].values()
        return {
            "/".join(folder.split("/")[:2])
            for entry in entries
            for folder in entry["folders"]
        }

    def _delete_own_superseded_folders(self) -> None:
        self._recent_folders.append(self._folders_in_use())
        for folder in set(self._own_folders).difference(*self._recent_folders):
            self._own_folders.pop(folder).delete()


def publish(
    df: DataFrame,
    output: str,
    table: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame as a table, overwriting any previous version, and return the stored table."""
    store = Store(df.sparkSession, output)
    store.replace(table, df, partition_by, file_format)
    return store.read(table)
