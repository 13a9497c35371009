"""Parquet tables with atomic commits, so an interrupted job leaves either the old or the new state.

Each write goes to a new, plain Parquet folder under `data/`. A small numbered commit file under
`commits/` then lists the folders that make up the table and the idempotency keys already applied.
Readers use the latest commit, so they never see a partial write.

Nothing is overwritten or deleted: `unused_folders` lists what a retention job may remove. A table
supports only one writing job at a time.
"""

import threading
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from lapsewatch.operators.skew import key_bucket, lookup_join
from lapsewatch.sources import files

# Small writes are compacted once a table consists of more than this many writes.
MAX_WRITES = 24
# Salt buckets per partition, because Spark cannot split one task's shuffle output for a single key.
KEYS_PER_PART = 16


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a delivery or a streaming micro-batch so that replays can be detected."""

    source: str
    batch: int = 0


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit 0 is the state before the first write."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)

    def writes(self) -> set[str]:
        """Return the IDs of the writes that produced this commit's folders."""
        return {folder.partition("/")[0] for folder in self.folders}

    def covers(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether this commit already includes the write with the given key."""
        return (
            idempotency_key is not None
            and self.applied.get(idempotency_key.source, -1) >= idempotency_key.batch
        )


class Table:
    """A table supporting overwrite and append. Writes with an already applied key are skipped."""

    def __init__(
        self, spark: SparkSession, location: str, max_writes: int = MAX_WRITES
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.keys: list[str] = []
        self._max_writes = max_writes
        self._known = Commit()
        self._committing = threading.RLock()

    def head(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so no directory listing is needed."""
        with self._committing:
            number, step = self._known.number, 1
            while step:
                if files.exists(self.spark, self._commit_file(number + step)):
                    number, step = number + step, step * 2
                else:
                    step //= 2
            if number != self._known.number:
                self._known = Commit(
                    **files.read_json(self.spark, self._commit_file(number))
                )
            return self._known

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.head().number > 0

    def has_applied(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the write with the given key has already been committed."""
        return idempotency_key is not None and self.head().covers(idempotency_key)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        head = self.head()
        return self._scan(head, head.folders)

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with `df`."""
        if not self.has_applied(idempotency_key):
            self._commit(
                df.schema, self._write(df), self.head().folders, idempotency_key
            )

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append `df`. Multiple threads may append through the same instance."""
        if self.has_applied(idempotency_key):
            return
        added_folders = self._write(df)
        with self._committing:
            self._commit(df.schema, added_folders, (), idempotency_key)
            if len(self.head().writes()) > self._max_writes:
                self._fold_writes(self.head())

    def current_folders(self) -> list[str]:
        """Return the Parquet folders of the current snapshot, for external readers."""
        return [self._data_folder(folder) for folder in self.head().folders]

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded snapshots and uncommitted writes."""
        active_writes = self.head().writes()
        all_writes = files.list_names(self.spark, f"{self.location}/data")
        return [
            self._data_folder(write_id)
            for write_id in all_writes
            if write_id not in active_writes
        ]

    def _commit_file(self, number: int) -> str:
        return f"{self.location}/commits/{number:010d}.json"

    def _data_folder(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*map(self._data_folder, folders))

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        df.write.parquet(self._data_folder(write_id))
        return [write_id]

    def _size(self, folder: str) -> int:
        return files.total_bytes(self.spark, self._data_folder(folder))

    def _fold_writes(self, head: Commit) -> None:
        smallest_writes = tuple(
            sorted(head.writes(), key=self._size)[: self._max_writes // 2 + 1]
        )
        folders_to_compact = [
            folder for folder in head.folders if folder.startswith(smallest_writes)
        ]
        df = self._scan(head, folders_to_compact)
        self._commit(df.schema, self._write(df), folders_to_compact, None)

    def _commit(
        self,
        schema: StructType,
        added_folders: Sequence[str],
        removed_folders: Collection[str],
        idempotency_key: IdempotencyKey | None,
    ) -> None:
        with self._committing:
            head = self.head()
            retained_folders = [
                folder for folder in head.folders if folder not in removed_folders
            ]
            applied = (
                {**head.applied, idempotency_key.source: idempotency_key.batch}
                if idempotency_key
                else head.applied
            )
            folders = [*retained_folders, *added_folders]
            commit = Commit(
                head.number + 1, schema.jsonValue(), folders, applied, self.keys
            )
            files.create_json(
                self.spark, self._commit_file(commit.number), asdict(commit)
            )
            self._known = commit


class PartitionedTable(Table):
    """A table partitioned by an integer, such as month or version, with partition overwrite."""

    def __init__(self, spark: SparkSession, location: str, part: Column):
        super().__init__(spark, location)
        self.part = part

    def parts(self) -> set[int]:
        """Return the non-empty partitions from the latest commit, without reading any data."""
        return {self._part_of(folder) for folder in self.head().folders}

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        head = self.head()
        return self._scan(
            head,
            [folder for folder in head.folders if self._part_of(folder) in partitions],
        )

    def replace_parts(
        self,
        df: DataFrame,
        partitions: Collection[int],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite only the given partitions. Every row of `df` must belong to one of them."""
        if not self.has_applied(idempotency_key):
            removed_folders = {
                folder
                for folder in self.head().folders
                if self._part_of(folder) in partitions
            }
            self._commit(df.schema, self._write(df), removed_folders, idempotency_key)

    @staticmethod
    def _part_of(folder: str) -> int:
        return int(folder.rpartition("=")[2])

    def _write(self, df: DataFrame) -> list[str]:
        """Rebalance to the session's advisory partition size, then write partitioned by `part`.

        Rebalancing limits memory use: a task sorts all its rows by partition before writing any,
        and a Parquet file split takes many times its on-disk size in memory.
        """
        write_id = uuid.uuid4().hex
        write_path = self._data_folder(write_id)
        shuffle_keys = {
            "part": self.part,
            "_share": key_bucket(df.columns, KEYS_PER_PART),
        }
        rebalanced_df = (
            df.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys).drop("_share")
        )
        rebalanced_df.write.partitionBy("part").parquet(write_path)
        children = files.list_names(self.spark, write_path)
        return [
            f"{write_id}/{child}" for child in children if child.startswith("part=")
        ]


class KeyedTable(Table):
    """A merge-on-read table whose upserts write only the changed rows.

    The first folder is the base. Each later folder is a delta whose rows supersede all earlier
    rows with the same key. When there are too many deltas they are compacted into one, or into the
    base once they reach a quarter of its size. Upserted keys must not be null.

    An upsert keeps one row per key, or all rows per key if the table is `grouped`. This setting is
    stored in the schema metadata, so readers do not need to specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_writes: int = MAX_WRITES,
        grouped: bool = False,
    ):
        super().__init__(spark, location, max_writes)
        self.keys = list(keys)
        self._grouped = grouped

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows for keys matching `key_filter`, pushing it down to every scan."""
        head = self.head()
        df = self._scan(head, head.folders[:1]).filter(key_filter)
        if len(head.folders) > 1:
            changes_df = self._newest_changes(head).filter(key_filter)
            changed_keys_df = (
                self._scan(head, head.folders[1:]).select(*head.keys).filter(key_filter)
            )
            unchanged_df = lookup_join(df, changed_keys_df, head.keys, "left_anti")
            df = changes_df.unionByName(unchanged_df)
        return df.filter("NOT _withdrawn").drop("_change_no", "_withdrawn")

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        super().replace(self._as_change(df, lit(False)), idempotency_key)

    def upsert(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        withdrawn: Column | bool = False,
    ) -> None:
        """Replace all rows for the keys in `df`. Rows matching `withdrawn` become tombstones."""
        self.append(self._as_change(df, lit(withdrawn)), idempotency_key)

    def _as_change(self, df: DataFrame, withdrawn: Column) -> DataFrame:
        change_no = lit(self.head().number).alias(
            "_change_no", metadata={"grouped": self._grouped}
        )
        return df.select("*", change_no, withdrawn.alias("_withdrawn"))

    def _newest_changes(self, commit: Commit) -> DataFrame:
        latest_first = Window.partitionBy(*commit.keys).orderBy(desc("_change_no"))
        changes_df = self._scan(commit, commit.folders[1:])
        rank = (
            F.rank()
            if changes_df.schema["_change_no"].metadata.get("grouped")
            else row_number()
        )
        ranked_df = changes_df.withColumn("_age", rank.over(latest_first))
        return ranked_df.filter("_age = 1").drop("_age")

    def _fold_writes(self, head: Commit) -> None:
        base_size, *delta_sizes = map(self._size, head.folders)
        if 4 * sum(delta_sizes) >= base_size:
            self.replace(self.read())
        else:
            compacted_df = self._newest_changes(head)
            self._commit(
                compacted_df.schema, self._write(compacted_df), head.folders[1:], None
            )


def read_current_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot of any table type in this module, falling back to plain Parquet."""
    table = Table(spark, location)
    head = table.head()
    if head.keys:
        return KeyedTable(spark, location, head.keys).read()
    return table.read() if head.number else spark.read.parquet(location)
