"""Link free-text hospital medicine descriptions to concepts in a three-level dictionary using Spark.

The results are for secondary analysis, never for direct patient care.
"""

from termlink.operators.descriptions import distinct_descriptions
from termlink.operators.dictionary import Dictionary
from termlink.plans.matcher import Matcher
from termlink.rules import Gates, Rules
from termlink.sources.feeds import adapt_feed, read_feeds
from termlink.sources.store import CatalogStore, Store
from termlink.sources.tables import CatalogDatabase, ParquetFolder
from termlink.version import VERSION

__all__ = [
    "VERSION",
    "CatalogDatabase",
    "CatalogStore",
    "Dictionary",
    "Gates",
    "Matcher",
    "ParquetFolder",
    "Rules",
    "Store",
    "adapt_feed",
    "distinct_descriptions",
    "read_feeds",
]
