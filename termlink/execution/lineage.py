"""Reliable checkpoints that survive executor loss."""

import queue
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OBSERVATION_SECONDS = 60

_MAX_PLAUSIBLE_BYTES = 1 << 256
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="termlink-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    saved = df.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the digit count
    # doubles on every iteration until planning hangs, so discard an implausibly large estimate as well.
    execution = saved._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < _MAX_PLAUSIBLE_BYTES:
        return saved
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), saved._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_and_measure(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    saved = checkpoint(df.observe(observation, *metrics))
    result_queue = queue.SimpleQueue()
    # Observations use Spark's listener bus, which drops events under load. Fall back to a second pass on timeout.
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return saved, result_queue.get(timeout=OBSERVATION_SECONDS)
    except queue.Empty:
        return saved, saved.agg(*metrics).first().asDict()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    saved, metrics = checkpoint_and_measure(df, row_count="count(1)")
    return saved, metrics["row_count"]
