"""Storage for result tables and request/response logs, in a folder or catalog database. Single writer only."""

from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termlink.execution.joins import Lookup, null_safe_join
from termlink.execution.parallel import run_concurrently
from termlink.sources.result_tables import (
    CatalogTable,
    FolderTable,
    StoredTable,
    get_database_location,
    find_existing_keys,
)
from termlink.sources.schemas import DESCRIPTION_KEY, OUTCOME_COLUMNS, STORE_SCHEMAS

_MATCHES = "match_lookup_final"
_REJECTS = "unmappable"
_COMBINED_SCHEMA = f"{STORE_SCHEMAS[_MATCHES]}, is_match boolean, reason string"


class Store:
    """A store backed by Parquet folders under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._open("")

    def table(self, name: str, schema: StructType | str) -> StoredTable:
        return self.working_table(name, schema)

    def working_table(self, name: str, schema: StructType | str) -> FolderTable:
        """Return a table for a job's internal state. It is never registered in a catalog."""
        return FolderTable(self.spark, f"{self.location}/{name}", schema)

    def with_suffix(self, suffix: str) -> "Store":
        """Return a copy of this store that uses separate match and reject tables, named with ``suffix``."""
        suffixed_store = copy(self)
        suffixed_store._open(self.suffix + suffix)
        return suffixed_store

    def set_up(self, overwrite: bool = False) -> None:
        """Creates the missing tables and checks the schemas of the others. Safe to run again."""
        self.finish_replacing()
        run_concurrently(
            self.spark,
            *(partial(table.create, overwrite) for table in self.tables.values()),
        )

    def load(self, **rows: DataFrame) -> None:
        """Append each DataFrame, such as new requests or reviews, to the table named by its keyword."""
        run_concurrently(
            self.spark,
            *(partial(self.tables[name].append, df) for name, df in rows.items()),
        )

    def outcomes(self) -> DataFrame:
        """Return all matched and rejected descriptions, each with the ``run_id`` that stored it."""
        if self._incoming.exists():
            return self._incoming.read().select(*OUTCOME_COLUMNS, "run_id")
        return _union_results(self.matches.read(), self.rejects.read()).select(
            *OUTCOME_COLUMNS, "run_id"
        )

    def outcome_files(self) -> frozenset[str]:
        """Return the input files of ``outcomes``. Files are immutable, so the same files imply the same rows."""
        return frozenset(self.outcomes().inputFiles())

    def replace_outcomes(self, matches_df: DataFrame, rejects_df: DataFrame) -> None:
        """Atomically overwrite both result tables.

        The new rows are first written to a single staging table. That write is the commit point: ``outcomes``
        returns them from then on, and if the copy to the two result tables fails, the next writer completes it.
        """
        self._incoming.replace(_union_results(matches_df, rejects_df))
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """Complete an interrupted ``replace_outcomes``. Every job that modifies results calls this first."""
        if self._incoming.exists():
            staged_df = self._incoming.read()
            run_concurrently(
                self.spark,
                lambda: self.matches.replace(
                    staged_df.filter("is_match").select(self.matches.schema.names)
                ),
                lambda: self.rejects.replace(
                    staged_df.filter("NOT is_match").select(self.rejects.schema.names)
                ),
            )
            self._incoming.drop()

    def unseen(self, descriptions_df: DataFrame) -> DataFrame:
        """Return the rows of ``descriptions_df`` that have no stored outcome."""
        if not any(
            table.exists() for table in (self.matches, self.rejects, self._incoming)
        ):
            return descriptions_df
        batch = Lookup(descriptions_df)
        existing_keys_df = find_existing_keys(batch, self.outcomes(), DESCRIPTION_KEY)
        return null_safe_join(
            batch.rows, existing_keys_df, DESCRIPTION_KEY, "left_anti"
        )

    def next_run_id(self) -> str:
        """Return the highest integer run ID across matches and rejects, plus one."""
        return str(
            self.outcomes()
            .selectExpr("coalesce(max(try_cast(run_id AS bigint)), 0) + 1")
            .first()[0]
        )

    def _open(self, suffix: str) -> None:
        self.suffix = suffix
        self.tables = {
            name: self.table(
                name + suffix if name in (_MATCHES, _REJECTS) else name, schema
            )
            for name, schema in STORE_SCHEMAS.items()
        }
        self.matches, self.rejects = self.tables[_MATCHES], self.tables[_REJECTS]
        self.accuracy = self.tables["accuracy"]
        self.requests = self.tables["requests"]
        self.responses = self.tables["responses"]
        self.reviews = self.tables["reviewed_matches"]
        self._incoming = self.working_table(
            f"incoming_outcomes{suffix}", _COMBINED_SCHEMA
        )


class CatalogStore(Store):
    """A store backed by catalog tables in an existing ``database``, which SQL users can join to their own tables."""

    def __init__(self, spark: SparkSession, database: str):
        self.database = database
        super().__init__(spark, get_database_location(spark, database))

    def table(self, name: str, schema: StructType | str) -> StoredTable:
        return CatalogTable(self.spark, f"{self.database}.`{name}`", schema)


def _union_results(matches_df: DataFrame, rejects_df: DataFrame) -> DataFrame:
    flagged_df = matches_df.selectExpr("*", "true AS is_match")
    return flagged_df.unionByName(
        rejects_df.selectExpr("*", "false AS is_match"), allowMissingColumns=True
    )
