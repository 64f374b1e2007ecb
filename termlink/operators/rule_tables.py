"""Rule and word tables that are inlined into expressions and applied to every text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint

PAGE_ROWS_SETTING = "spark.termlink.rulePageRows"
DEFAULT_PAGE_ROWS = 10_000


class RuleTable:
    """A table that is collected and sent to tasks in bounded pages, using keyset pagination on ``key``.

    Curated lists fit in one page, which is fetched once. Larger tables need one pass over the data
    per page. Rows that share a key must be interchangeable.
    """

    def __init__(self, rules: DataFrame, key: str):
        self._rules, self._key = rules, key
        self._page_rows = int(
            rules.sparkSession.conf.get(PAGE_ROWS_SETTING, str(DEFAULT_PAGE_ROWS))
        )
        self._first_page = self._fetch(rules)

    def apply(
        self, df: DataFrame, column: str, transform: Callable[[str, list[Row]], Column]
    ) -> DataFrame:
        """Replace ``column`` with ``transform(column, page)`` for each page in order."""
        page = self._first_page
        while page:
            df = df.withColumn(column, transform(column, page))
            if len(page) < self._page_rows:
                break
            df = checkpoint(df)
            page = self._fetch(
                self._rules.filter(F.col(self._key) > page[-1][self._key])
            )
        return df

    def _fetch(self, rules: DataFrame) -> list[Row]:
        return rules.orderBy(self._key).take(self._page_rows)
