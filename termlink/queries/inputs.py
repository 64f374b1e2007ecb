"""Shared inputs for the built-in queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint, new_scratch_path
from termlink.operators.descriptions import (
    distinct_descriptions,
    distinct_texts,
    prepare_descriptions,
)
from termlink.operators.dictionary import Dictionary
from termlink.operators.catalog import concept_catalog
from termlink.plans.matcher import Matcher
from termlink.sources.feeds import read_feeds
from termlink.sources.store import Store
from termlink.sources.tables import ParquetFolder


class Inputs:
    """Access to the input tables in a data directory and the datasets commonly derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = ParquetFolder(spark, data_dir)
        self.dictionary = Dictionary(self.tables)
        self.matcher = Matcher(self.dictionary)
        self.rules = self.dictionary.rules

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @cached_property
    def rows(self) -> DataFrame:
        return read_feeds(self.tables)

    def texts(self) -> DataFrame:
        return distinct_texts(self.rows)

    def descriptions(self) -> DataFrame:
        return distinct_descriptions(self.rows)

    def prepared(self) -> DataFrame:
        return prepare_descriptions(self.descriptions(), self.dictionary)

    def match_texts(self) -> DataFrame:
        """Return the distinct match texts, checkpointed so downstream filters do not recompute the rewrites."""
        return checkpoint(self.prepared().select("match_text").distinct())

    def outcomes(self) -> DataFrame:
        """Return each description's match outcome, with its ``match_text`` and ``row_count``."""
        return self.matcher.match(self.descriptions(), self["reviewed_matches"])

    def catalog(self) -> Lookup:
        return Lookup(concept_catalog(self.dictionary))

    def reviewed_pairs(self) -> DataFrame:
        return self["reviewed_matches"].select("description", "match_term").distinct()

    def new_store(self, *table_names: str) -> Store:
        """Create a store in the shared scratch directory containing only copies of the named input tables."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        store.load(**{name: self[name] for name in table_names})
        return store
