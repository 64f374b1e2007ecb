"""Point-in-time URL filtering against a changing blocklist, using only built-in Spark functions.

The blocklist is a change log with ``pattern``, ``action``, ``category`` and a ``listed_on`` date. A pattern is a
host with an optional path, and also matches subdomains and subpaths. The 'block' and 'allow' actions apply from
the start of that day in UTC until the pattern's next entry; 'remove' only ends the previous action.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import left_merge_join
from termlink.functions.sql import utc_date
from termlink.llm.documents import build_lookup, with_row_ids

# In ascending order of precedence, which breaks ties between entries for the same pattern and day.
ACTIONS = ("remove", "allow", "block")

_URL = r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_VERDICT_COLUMNS = (
    "blocked",
    "action",
    "pattern",
    "category",
    "valid_from",
    "valid_to",
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build non-overlapping ``[valid_from, valid_to)`` date intervals for each canonical ``pattern``.

    A null ``valid_to`` means the interval is still open. Consecutive duplicate entries, such as those from daily
    snapshots, are merged into one interval. Entries without a host, a date or a known action are ignored.
    """
    return _build_timelines(entries).selectExpr("pattern", "inline(intervals)")


def evaluate_captures(
    captures: DataFrame,
    entries: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Annotate each capture with the blocklist entry in effect at fetch time and a ``blocked`` flag.

    If several entries match, the longest host takes precedence, then the longest path. If none match, as with a
    null or malformed URL, the capture is not blocked and the entry columns are null. Captures without a timestamp
    use the final state of the blocklist. Existing columns with the same names as the added ones are replaced, and
    duplicate rows are preserved. Captures are checkpointed, so pass only the columns needed downstream.
    """
    timelines = build_lookup(
        _build_timelines(entries),
        labels="coalesce(max(labels), 1)",
        segments="coalesce(max(segments), 0)",
    )
    passthrough_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in captures.columns
        if name.lower() not in _VERDICT_COLUMNS
    ]
    fetch_date = F.expr(
        f"coalesce({utc_date(f'CAST(`{fetched_at}` AS timestamp)')}, DATE '9999-12-31')"
    )
    url_string = F.col(f"`{url}`").cast("string")
    rows = with_row_ids(
        captures.select(
            F.struct(*passthrough_columns).alias("capture"),
            url_string.alias("address"),
            fetch_date.alias("day"),
        )
    )

    # Candidates deeper than the deepest blocklist pattern cannot match, which bounds the join keys per URL.
    parsed = rows.select("row_id", "day", *_parse_url(F.col("address"))).filter(
        "size(host) > 0"
    )
    candidates = parsed.selectExpr(
        "*",
        f"explode(sequence(1, least(size(host), {timelines.measured['labels']}))) AS n",
    )
    candidates = candidates.selectExpr(
        "*",
        f"explode(sequence(0, least(size(path), {timelines.measured['segments']}))) m",
    )
    pattern = _format_pattern(F.expr("slice(host, -n, n)"), F.expr("slice(path, 1, m)"))
    matches = timelines.join(
        candidates.select("row_id", "day", pattern.alias("pattern")), ["pattern"]
    )

    active_interval_sql = "inline(filter(intervals, i -> i.valid_from <= day AND (i.valid_to IS NULL OR day < i.valid_to)))"
    active_matches = matches.selectExpr(
        "row_id", "labels", "segments", "pattern", active_interval_sql
    )
    longest_matches = active_matches.groupBy("row_id").agg(
        F.max(F.struct("labels", "segments", *_VERDICT_COLUMNS[1:])).alias("entry")
    )
    return left_merge_join(rows, longest_matches, "row_id").selectExpr(
        "capture.*",
        "entry.action <=> 'block' AS blocked",
        *(f"entry.{name}" for name in _VERDICT_COLUMNS[1:]),
    )


def _build_timelines(entries: DataFrame) -> DataFrame:
    """Collect ``intervals`` into one row per pattern. Deduplicating by day first bounds the row size."""
    precedence = (
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
        .cast("int")
        .alias("precedence")
    )
    valid_entries = entries.select(
        *_parse_url(F.col("pattern").cast("string")),
        precedence,
        F.col("category").cast("string").alias("category"),
        F.col("listed_on").try_cast("date").alias("day"),
    ).filter("size(host) > 0 AND precedence > 0 AND day IS NOT NULL")
    keyed_entries = valid_entries.withColumns(
        {
            "pattern": _format_pattern(F.col("host"), F.col("path")),
            "labels": F.size("host"),
            "segments": F.size("path"),
        }
    )
    keys = ("pattern", "labels", "segments")
    daily_states = keyed_entries.groupBy(*keys, "day").agg(
        F.max(F.struct("precedence", "category")).alias("state")
    )
    histories = daily_states.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("day", "state"))).alias("log")
    )
    state_changes = histories.select(
        *keys,
        F.expr(
            "filter(log, (e, n) -> NOT e.state <=> get(log, n - 1).state) AS changes"
        ),
    )

    def to_interval(change: Column, index: Column) -> Column:
        return F.struct(
            F.element_at(F.lit(list(ACTIONS)), change["state"]["precedence"]).alias(
                "action"
            ),
            change["state"]["category"].alias("category"),
            change["day"].alias("valid_from"),
            F.get("changes", index + 1)["day"].alias("valid_to"),
        )

    intervals = F.filter(
        F.transform("changes", to_interval),
        lambda interval: interval["action"] != "remove",
    )
    return state_changes.select(*keys, intervals.alias("intervals"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lower-cased ``host`` labels and ``path`` segments, ignoring all other components."""
    host = F.array_remove(F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\."), "")
    path = F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")
    return host.alias("host"), path.alias("path")


def _format_pattern(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.array_join(host, "."), path)
