"""Fixed-schema tables that support append and overwrite, addressed by path or by Spark catalog name.

An overwrite always writes to a new folder and then switches to it, so a table can be rewritten from its own
data, a failed write has no effect, and existing readers keep working. Each table supports one writer at a time.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termlink.execution.joins import Lookup, null_safe_join
from termlink.functions.sql import quote

# Tiered compaction: every 8th append merges the previous 7, every 64th the previous 63, and so on.
_MERGE_FACTOR = 8
_WRITE_FOLDER_PATTERN = re.compile(
    r"/((\d+)-(full|dropped|added)(?:-since-(\d+))?)(?:,|}$)"
)


class AppendValidationError(ValueError):
    """Raised before writing any data. ``outcome`` is "schema_mismatch", "key_in_target" or "key_repeated"."""

    def __init__(self, outcome: str, detail: str):
        super().__init__(f"{outcome}: {detail}")
        self.outcome = outcome


def refuse_known_keys(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> None:
    """Raise if appending ``batch`` to ``stored`` would create duplicate keys. Key comparison is null-safe."""
    batch_keys = Lookup(batch.groupBy(*key).count(), repeated="count_if(`count` > 1)")
    existing_count = find_existing_keys(batch_keys, stored, key).count()
    duplicate_count = batch_keys.measured["repeated"]
    if existing_count:
        raise AppendValidationError(
            "key_in_target", f"{existing_count} keys are already stored"
        )
    if duplicate_count:
        raise AppendValidationError(
            "key_repeated", f"{duplicate_count} keys occur more than once in the batch"
        )


def find_existing_keys(
    batch: Lookup, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored keys that appear in the batch. For a small batch, ``stored`` is scanned but not shuffled."""
    return null_safe_join(
        stored.select(*key), batch.view(*key).hinted, key, "left_semi"
    )


def get_database_location(spark: SparkSession, database: str) -> str:
    return unquote(spark.catalog.getDatabase(database).locationUri)


class StoredTable(ABC):
    """Base class for folder and catalog tables. ``name`` is a path or a qualified table name."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        self.spark, self.name = spark, name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout_checked = False

    @abstractmethod
    def drop(self) -> None:
        """Drop the table without deleting its data files."""

    @abstractmethod
    def _folders(self) -> list[str]:
        """Return the Parquet folders that hold the current rows, or an empty list if the table does not exist."""

    @abstractmethod
    def _overwrite(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _add(self, df: DataFrame) -> None: ...

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        """The rows as of now; later writes do not change the result. A missing table is empty."""
        self._check_stored_layout()
        folders = self._folders()
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else self._no_rows()
        )

    def read_as_stored(self) -> DataFrame:
        """Read the table with the schema it was written with, which may be from an earlier release."""
        return self.spark.read.parquet(*self._folders())

    def create(self, overwrite: bool = False) -> None:
        """Create an empty table. If it exists and ``overwrite`` is false, only validate its schema."""
        if overwrite or not self.exists():
            self.replace(self._no_rows())
        else:
            self._layout_checked = False
            self._check_stored_layout()

    def save(self, df: DataFrame, overwrite: bool = False) -> None:
        """Save ``df`` as the table. Raise if the table already exists, unless ``overwrite`` is set."""
        if self.exists() and not overwrite:
            raise FileExistsError(f"{self.name} already holds a table")
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        self._require_schema(df)
        self._overwrite(df)
        self._layout_checked = True

    def append(self, df: DataFrame) -> None:
        self._check_stored_layout()
        self._require_schema(df)
        self._add(df)

    def guarded_append(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append ``df``, or raise ``AppendValidationError`` on a schema mismatch or duplicate key."""
        self._require_schema(df)
        refuse_known_keys(df, self.read(), key)
        self.append(df)

    def compact(self) -> None:
        """Compact many small batches into a single write of well-sized files."""
        self.replace(self.read().hint("rebalance"))

    def _no_rows(self) -> DataFrame:
        columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")

    def _check_stored_layout(self) -> None:
        """Validate the stored schema, since columns missing from the files would otherwise be read as nulls."""
        if not self._layout_checked and self.exists():
            self._require_schema(self.read_as_stored())
        self._layout_checked = True

    def _require_schema(self, df: DataFrame) -> None:
        """Validate column names, order and types. Nullability is ignored, as a Parquet round trip loses it."""
        actual = df.schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise AppendValidationError(
                "schema_mismatch", f"{self.name} takes {expected}, not {actual}"
            )


class _Segment(NamedTuple):
    """A numbered output folder. Once committed, it covers all writes from ``since`` through ``number``."""

    number: int
    since: int
    kind: str
    folder: str


class FolderTable(StoredTable):
    """A table stored as one folder per write, each visible only once Spark writes its ``_SUCCESS`` marker.

    Appends are compacted incrementally, so a read opens only a few folders regardless of the number of appends.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        super().__init__(spark, name, schema)
        self._written: set[str] = set()

    def drop(self) -> None:
        self._write(self._no_rows(), self._next_number(), "dropped")

    def superseded(self) -> list[str]:
        """Return the folders outside the current snapshot. They are safe to delete while no job uses the table."""
        live_segments = self._live_writes()
        return [
            segment.folder for segment in self._writes() if segment not in live_segments
        ]

    def reclaim(self, keep: int = 0) -> None:
        """Delete the superseded folders written by this instance, retaining the ``keep`` most recent."""
        for folder in [
            folder for folder in self.superseded() if folder in self._written
        ][keep:]:
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _folders(self) -> list[str]:
        return [
            segment.folder
            for segment in self._live_writes()
            if segment.kind != "dropped"
        ]

    def _overwrite(self, df: DataFrame) -> None:
        self._write(df, self._next_number(), "full")

    def _add(self, df: DataFrame) -> None:
        number, span, kind = self._next_number(), 1, "added"
        while number % (span * _MERGE_FACTOR) == 0:
            span *= _MERGE_FACTOR
        if segments_to_merge := [
            s
            for s in self._live_writes()
            if s.kind == "added" and s.number > number - span
        ]:
            existing_df = self.spark.read.schema(self.schema).parquet(
                *(segment.folder for segment in segments_to_merge)
            )
            df = existing_df.union(df).hint("rebalance")
            kind = f"added-since-{segments_to_merge[-1].since}"
        self._write(df, number, kind)

    def _write(self, df: DataFrame, number: int, kind: str) -> None:
        folder = f"{self.name}/{number:08d}-{kind}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("errorifexists").parquet(folder)
        self._written.add(folder)

    def _next_number(self) -> int:
        return max((segment.number for segment in self._writes()), default=0) + 1

    def _writes(self) -> list[_Segment]:
        """List all segments, committed or not, newest first. The listing is fetched from the JVM as one string."""
        fs, root = self._locate(self.name)
        if not fs.exists(root):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(root)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        segments = (
            _Segment(
                int(number),
                int(since or number) if kind == "added" else 0,
                kind,
                f"{self.name}/{folder}",
            )
            for folder, number, kind, since in _WRITE_FOLDER_PATTERN.findall(listing)
        )
        return sorted(segments, reverse=True)

    def _live_writes(self) -> list[_Segment]:
        live_segments = []
        for segment in self._writes():
            if not live_segments or segment.number < live_segments[-1].since:
                fs, success_marker = self._locate(f"{segment.folder}/_SUCCESS")
                if fs.exists(success_marker):
                    live_segments.append(segment)
        return live_segments

    def _locate(self, path: str):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class CatalogTable(StoredTable):
    """An unpartitioned Parquet table, ``<database>.<table>``, where plain SQL queries see exactly the current rows.

    Data is stored under the database location. Appends are only as atomic as Spark's job commit.
    """

    def drop(self) -> None:
        if self._details()["Type"] != "EXTERNAL":
            raise ValueError(f"Dropping {self.name} would delete its files")
        self.spark.sql(f"DROP TABLE {self.name}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read_as_stored(self) -> DataFrame:
        return self.spark.read.schema(self.spark.table(self.name).schema).parquet(
            *self._folders()
        )

    def _folders(self) -> list[str]:
        return [self._details()["Location"]] if self.exists() else []

    def _overwrite(self, df: DataFrame) -> None:
        database, _, table = self.name.rpartition(".")
        folder = f"{get_database_location(self.spark, database)}/{table.strip('`')}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        if (
            self.exists()
            and self.read_as_stored().schema.simpleString()
            != self.schema.simpleString()
        ):
            self.drop()
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quote(folder)}")
        else:
            self.spark.catalog.createTable(self.name, folder, "parquet")
        self.spark.catalog.refreshTable(self.name)

    def _add(self, df: DataFrame) -> None:
        if self.exists():
            df.write.insertInto(self.name)
        else:
            self._overwrite(df)

    def _details(self) -> dict[str, str]:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        if (
            details.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in details
        ):
            raise ValueError(f"{self.name} is not an unpartitioned Parquet table")
        return details
