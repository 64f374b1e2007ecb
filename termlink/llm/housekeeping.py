"""Periodic garbage collection, so that Spark releases intermediate results while a multi-job operator runs."""

import gc
import threading
import time
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

_MIN_PAUSE_SECONDS = 4
# Waiting this multiple of the last collection's duration limits GC overhead to a few percent.
_PAUSE_FACTOR = 20


def releasing_intermediates[**P, R](operator: Callable[P, R]) -> Callable[P, R]:
    """Periodically request garbage collection in the driver JVM while ``operator(docs, ...)`` runs.

    Spark cleans up the broadcasts, shuffle files and checkpoints of completed steps only after a collection,
    which it triggers just every 30 minutes. Until then they accumulate in memory and on disk.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs):
        stop_event = threading.Event()
        jvm_system = docs.sparkSession.sparkContext._jvm.System

        def run_periodic_gc() -> None:
            pause_seconds = _MIN_PAUSE_SECONDS
            while not stop_event.wait(pause_seconds):
                start_time = time.monotonic()
                gc.collect()
                jvm_system.gc()
                pause_seconds = max(
                    _PAUSE_FACTOR * (time.monotonic() - start_time), _MIN_PAUSE_SECONDS
                )

        threading.Thread(target=run_periodic_gc, daemon=True).start()
        try:
            return operator(docs, *args, **kwargs)
        finally:
            stop_event.set()

    return wrapper
