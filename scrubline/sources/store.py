"""Parquet table store with atomic multi-table commits and exactly-once updates for incremental jobs.

Writes always go to new folders. They take effect when a small, versioned JSON commit file is
renamed into place in ``_commits``; it lists each table's folders and the inputs applied so far.
An interrupted job therefore leaves the previous version readable, and a restarted job can tell
which inputs were committed. A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, desc, lit, rank, struct
from pyspark.sql.types import StructType

from scrubline.sources.files import Location
from scrubline.sources.keyed import filter_by_batch_keys, write_by_key
from scrubline.sources.scratch import materialize
from scrubline.sources.writers import write_split

# Tiered compaction merges this many folders of one tier into a single folder of the next. This keeps
# the folder count and write amplification low, even for long-running streams.
FOLDERS_PER_MERGE = 16

_log = logging.getLogger(__name__)


class _TableEntry(NamedTuple):
    """Table metadata in a commit. If ``key`` is set, rows in later folders replace earlier rows with the same key.

    Data files are sorted by ``order``, the column used for batch lookups.
    """

    schema: dict
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    writes: int = 0
    order: str | None = None


class TableStore:
    """The tables under a root folder, as of the latest commit. Modify them inside :meth:`transaction`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = Location(spark, f"{root}/_commits")
        self._made_here: set[str] = set()
        self._load_latest_commit()

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch or a later one from ``source`` has been committed."""
        return self._applied.get(source, -1) >= batch_id

    def folders(self, table: str) -> list[str]:
        """Return the data folders of the table's current version, excluding superseded ones."""
        return [f"{self.root}/{folder}" for folder in self._tables[table].folders]

    def read(self, table: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        entry = self._tables[table]
        folders = [
            folder
            for folder in entry.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not entry.key or len(folders) == 1:
            return self._scan(entry, folders).drop("_key", "_version")
        base_df = self._scan(entry, folders[:1])
        delta_df = self._scan(entry, folders[1:])
        return (
            base_df.join(delta_df, "_key", "left_anti")
            .unionByName(_get_latest_by_key(delta_df))
            .drop("_key", "_version")
        )

    def read_matching(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Read the current rows of an upserted table that match ``df`` on ``key``.

        ``key`` must be the table's first key column, and ``df`` must be materialized.
        """
        entry = self._tables[table]
        matched_df = filter_by_batch_keys(self._scan(entry, entry.folders), df, key)
        return (
            matched_df if len(entry.folders) == 1 else _get_latest_by_key(matched_df)
        ).drop("_key", "_version")

    def with_stored(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Union ``df`` with the stored rows that match it on ``key``, in preparation for a merge."""
        if table not in self:
            return df
        df = materialize(df)
        return df.union(self.read_matching(table, df, key).select(*df.columns))

    def unseen(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        if table not in self:
            return df
        df = materialize(df)
        existing_keys_df = filter_by_batch_keys(self.read(table).select(key), df, key)
        return df.join(existing_keys_df, key, "left_anti").select(*df.columns)

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders left by earlier versions and aborted transactions."""
        referenced = {
            folder.partition("/part=")[0]
            for table in self._tables
            for folder in self.folders(table)
        }
        table_paths = [f"{self.root}/{table}" for table in self._tables]
        all_folders = [
            f"{path}/{name}"
            for path in table_paths
            for name in Location(self.spark, path).children()
        ]
        return [folder for folder in all_folders if folder not in referenced]

    def remove_superseded(self) -> None:
        """Delete superseded folders written by this instance. Call only between transactions.

        This invalidates DataFrames that were read from earlier versions.
        """
        for folder in self._made_here.intersection(self.superseded_folders()):
            Location(self.spark, folder).delete()
            self._made_here.remove(folder)

    @contextmanager
    def transaction(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[None]:
        """Atomically commit all changes made in the block, recording the source and batch ID if a source is given."""
        self.version += 1
        if source:
            self._applied[source] = batch_id
        try:
            yield
            tables = {name: entry._asdict() for name, entry in self._tables.items()}
            staged_commit = self._commits / f"{uuid4().hex}.draft"
            staged_commit.write_text(
                json.dumps(
                    {
                        "version": self.version,
                        "applied": self._applied,
                        "tables": tables,
                    }
                )
            )
            staged_commit.rename(self._commits / f"{self.version:012d}.json")
        except BaseException:
            self._load_latest_commit()
            raise
        _log.info("committed version %d of %s", self.version, self.root)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._tables[table] = _TableEntry(
            df.schema.jsonValue(), [self._write(table, df)], writes=1
        )
        return self.read(table)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Sequence[str] = (),
    ) -> None:
        """Replace the given partitions with ``df``, partitioned by ``partition_col`` (a simple label such as a month).

        Each task writes its own rows without a shuffle, so a partition can be of any size.
        """
        folder = self._write(
            table, df.withColumn("part", partition_col), partition_by=["part"]
        )
        names = Location(self.spark, f"{self.root}/{folder}").children()
        new_folders = [f"{folder}/{name}" for name in names if name.startswith("part=")]
        entry = self._entry(table, df)
        retained_folders = [
            path
            for path in entry.folders
            if _parse_partition_value(path) not in partitions
        ]
        self._tables[table] = entry._replace(folders=retained_folders + new_folders)

    def append(self, table: str, df: DataFrame, order: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. ``order`` is the sort key for later :meth:`unseen` lookups."""
        entry = self._entry(table, df)._replace(order=order)
        folder = self._write(table, df, order)
        self._add_folder(table, entry, folder)
        return self._scan(entry, [folder])

    def append_unseen(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows with new keys (see :meth:`unseen`) and return the written rows."""
        return self.append(table, self.unseen(table, df, key), order=key)

    def append_split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to its ``destination`` table in one pass. Each table exposes only its ``table_columns``."""
        root = Location(self.spark, self.root)
        staging_dir = self._new_folder("_drafts")
        table_ids = {
            table: str(index) for index, table in enumerate(table_columns, start=1)
        }
        write_split(
            df,
            str(root / staging_dir),
            array_position(lit(list(table_columns)), destination),
            table_ids.values(),
        )
        for table, columns in table_columns.items():
            folder = self._new_folder(table)
            (root / staging_dir / table_ids[table]).rename(root / folder)
            self._add_folder(table, self._entry(table, df.select(*columns)), folder)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows with the same key while writing only the incoming rows."""
        entry = self._entry(table, df)._replace(key=keys, order=keys[0])
        self._add_folder(
            table,
            entry,
            self._write(table, df.withColumn("_version", lit(entry.writes)), keys[0]),
        )

    def _load_latest_commit(self) -> None:
        commit_files = [
            name for name in self._commits.children() if name.endswith(".json")
        ]
        commit = (
            json.loads((self._commits / commit_files[-1]).read_text())
            if commit_files
            else {}
        )
        self.version: int = commit.get("version", 0)
        self._applied: dict[str, int] = commit.get("applied", {})
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }

    def _entry(self, table: str, df: DataFrame) -> _TableEntry:
        return self._tables.get(table, _TableEntry(df.schema.jsonValue()))

    def _new_folder(self, table: str) -> str:
        folder = f"{table}/v{self.version}-{uuid4().hex}"
        self._made_here.add(f"{self.root}/{folder}")
        return folder

    def _write(
        self,
        table: str,
        df: DataFrame,
        order: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = self._new_folder(table)
        if order:
            write_by_key(df, f"{self.root}/{folder}", order)
        else:
            df.write.partitionBy(*partition_by).parquet(f"{self.root}/{folder}")
        return folder

    def _add_folder(self, table: str, entry: _TableEntry, folder: str) -> None:
        folders = [*entry.folders, folder]
        count = entry.writes + 1
        while count % FOLDERS_PER_MERGE == 0:
            recent_df = self._scan(entry, folders[-FOLDERS_PER_MERGE:])
            compacted_df = (
                _get_latest_by_key(recent_df).drop("_key") if entry.key else recent_df
            )
            partitioned_df = (
                compacted_df.repartitionByRange(entry.order)
                if entry.order
                else compacted_df
            )
            folders[-FOLDERS_PER_MERGE:] = [
                self._write(table, partitioned_df, entry.order)
            ]
            count //= FOLDERS_PER_MERGE
        self._tables[table] = entry._replace(folders=folders, writes=entry.writes + 1)

    def _scan(self, entry: _TableEntry, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, including the ``_version`` and ``_key`` columns for upserted tables."""
        schema = StructType.fromJson(entry.schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not entry.key:
            return self.spark.read.schema(schema).parquet(*paths)
        versioned_df = self.spark.read.schema(
            schema.add("_version", "integer")
        ).parquet(*paths)
        # Wrap the key in a struct for null-safe equality.
        return versioned_df.withColumn("_key", struct(*entry.key))


def _get_latest_by_key(versioned_df: DataFrame) -> DataFrame:
    version_rank = rank().over(Window.partitionBy("_key").orderBy(desc("_version")))
    return (
        versioned_df.withColumn("_age", version_rank)
        .filter(col("_age") == 1)
        .drop("_age")
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("part=")[2]
