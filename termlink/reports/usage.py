"""Join outcomes back to prescription rows and compute coverage and prescribing metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, null_safe_join
from termlink.execution.lineage import checkpoint_and_measure
from termlink.execution.parallel import get_task_count
from termlink.functions.sql import utc_month
from termlink.operators.descriptions import distinct_descriptions, with_description
from termlink.sources.schemas import DESCRIPTION_KEY, VERDICT_COLUMNS

SORT_ROWS_SETTING = "spark.termlink.sortRows"
DEFAULT_SORT_ROWS = 250_000


def code_prescriptions(prescriptions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the description's verdict to each adapted feed row without dropping or duplicating rows."""
    lookup = Lookup(outcomes.select(*DESCRIPTION_KEY, *VERDICT_COLUMNS))
    return lookup.annotate(with_description(prescriptions), DESCRIPTION_KEY)


def outcome_funnel(outcomes: DataFrame) -> DataFrame:
    """Return the count and share of descriptions and rows (``row_count``) that each step matched or rejected."""
    grouped = outcomes.groupBy(
        F.expr("coalesce(match_level, reason) AS outcome"),
        F.expr("reason IS NULL AS matched"),
    )
    counts = grouped.agg(
        F.expr("count(1) AS description_count"), F.expr("sum(row_count) AS row_count")
    )
    counts, totals = checkpoint_and_measure(
        counts, descriptions="sum(description_count)", rows="sum(row_count)"
    )
    return counts.withColumns(
        {
            "description_share": F.col("description_count") / totals["descriptions"],
            "row_share": F.col("row_count") / totals["rows"],
        }
    )


def hospital_coverage(hospital_counts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute mapping coverage per hospital from the output of ``count_descriptions`` grouped by org_code."""
    return (
        null_safe_join(
            hospital_counts,
            outcomes.select(*DESCRIPTION_KEY, "match_id"),
            DESCRIPTION_KEY,
            "left",
        )
        .groupBy("org_code")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(if(match_id IS NULL, 0, row_count)) AS matched_rows"),
            F.expr("count(description) AS description_count"),
            F.expr("count(match_id) AS matched_descriptions"),
        )
        .selectExpr("*", "matched_rows / row_count AS matched_share")
    )


def substance_usage(
    prescriptions: DataFrame, outcomes: DataFrame, catalog: Lookup
) -> DataFrame:
    """Count prescriptions and hospitals per substance and UTC month prescribed, deduplicating resent records.

    Partitions are sized by the outcomes' ``row_count``. If it is missing, ``prescriptions`` needs an extra scan.
    """
    if "row_count" not in outcomes.columns:
        outcomes = null_safe_join(
            outcomes, distinct_descriptions(prescriptions), DESCRIPTION_KEY
        )
    substance_lookup = Lookup(
        catalog.join(
            outcomes.selectExpr(
                *DESCRIPTION_KEY, "match_id AS concept_id", "row_count"
            ),
            ["concept_id"],
        )
        .filter("vtmid IS NOT NULL")
        .select(*DESCRIPTION_KEY, "vtmid", "row_count")
    )
    dated_records = prescriptions.filter(
        "prescribed_at IS NOT NULL AND raw_text IS NOT NULL"
    ).selectExpr(
        "dataset_id",
        "record_id",
        "org_code",
        "raw_text",
        "raw_form",
        f"{utc_month('prescribed_at')} AS month_start",
    )
    coded_records = (
        substance_lookup.annotate(with_description(dated_records), DESCRIPTION_KEY)
        .filter("vtmid IS NOT NULL")
        .select("vtmid", "month_start", "dataset_id", "org_code", "record_id")
    )
    dedup_window = "PARTITION BY record_id, dataset_id, vtmid, month_start, task ORDER BY record_id"
    usage = (
        _repartition_records(coded_records, substance_lookup.rows)
        # Two distinct aggregates would expand each row into two, so count only the first row of each record.
        .selectExpr("*", f"row_number() OVER ({dedup_window}) AS place")
        .groupBy(F.expr("vtmid AS concept_id"), "month_start")
        .agg(
            F.expr("count_if(place = 1) AS prescription_count"),
            F.expr("count(DISTINCT org_code) AS hospital_count"),
        )
    )
    return catalog.join(usage, ["concept_id"], costly=True).selectExpr(
        "vtmid",
        "month_start",
        "concept_name AS substance_name",
        "prescription_count",
        "hospital_count",
    )


def _repartition_records(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Repartition ``df`` by a new ``task`` column, targeting ``spark.termlink.sortRows`` rows per partition.

    Duplicates are rare, so records are not pre-aggregated before this shuffle. Each (substance, month) stays in
    one partition, where partial aggregation reduces its hospitals to a few rows. If a substance's ``row_count``
    in ``counts`` exceeds the target, it is instead salted by record id across as many partitions as it would fill.
    """
    spark = df.sparkSession
    rows_per_partition = int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    size_lookup = Lookup(
        counts.groupBy("vtmid").agg(F.expr("sum(row_count) AS row_count")),
        total="coalesce(sum(row_count), 0)",
    )
    num_partitions = max(
        get_task_count(spark),
        math.ceil(size_lookup.measured["total"] / rows_per_partition),
    )
    salt = f"pmod(xxhash64(record_id), greatest(ceil(row_count / {rows_per_partition}), 1))"
    partition_id = f"CAST(pmod(hash(vtmid, month_start) + {salt}, {num_partitions}) AS int) AS task"
    return (
        size_lookup.join(df, ["vtmid"])
        .selectExpr(partition_id, *df.columns)
        .repartitionById(num_partitions, "task")
    )
