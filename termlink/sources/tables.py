"""Access to input tables by name, from a Parquet folder or a catalog database.

Any mapping from table name to DataFrame, including a plain ``dict``, can be used instead.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from termlink.sources.result_tables import CatalogTable
from termlink.sources.schemas import INPUT_SCHEMAS


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


class ParquetFolder:
    """Reads ``<folder>/<name>.parquet``. Known tables use their declared schema to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read
        if name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.parquet(f"{self._folder}/{name}.parquet")


class CatalogDatabase:
    """Reads ``<database>.<name>``, refreshing the table first to pick up files written by other jobs."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark, self._database = spark, database

    def __getitem__(self, name: str) -> DataFrame:
        table = f"{self._database}.`{name}`"
        self._spark.catalog.refreshTable(table)
        return self._spark.table(table)

    def save(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        """Save ``df`` as a catalog table. Raise if the table already exists, unless ``overwrite`` is set."""
        self._table(name, df).save(df, overwrite)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table with the same schema, creating the table if it does not exist."""
        self._table(name, df).append(df)

    def _table(self, name: str, df: DataFrame) -> CatalogTable:
        return CatalogTable(self._spark, f"{self._database}.`{name}`", df.schema)
