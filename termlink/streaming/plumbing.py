"""File sources and idempotent sinks for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termlink.sources.schemas import INPUT_SCHEMAS
from termlink.sources.store import Store


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the named input table."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch's new or updated rows, checkpointing to the store.

    With a trigger ``interval`` such as "10 minutes" the query keeps running; otherwise it stops once caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/progress/{job_name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


class BatchLog:
    """A sink that appends each micro-batch to a table exactly once, tagged with its ``batch_id``."""

    def __init__(self, store: Store, name: str, schema: str):
        self.table = store.working_table(name, f"{schema}, batch_id bigint")
        self._last_batch_id = None

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append ``batch_df``, unless an earlier attempt wrote it but stopped before committing its checkpoint."""
        if self._last_batch_id is None:
            self._last_batch_id = (
                self.table.read().selectExpr("coalesce(max(batch_id), -1)").first()[0]
            )
        if batch_id > self._last_batch_id:
            self.table.append(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"))
            self._last_batch_id = batch_id
        else:
            # Force evaluation of the replayed batch; otherwise a stateful query does not commit its state.
            batch_df.write.format("noop").mode("append").save()
