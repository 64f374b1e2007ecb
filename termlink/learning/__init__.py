"""Models trained on human labels for cases the rules do not cover.

Both models are cross-fitted: descriptions are hashed into folds, and each is scored by a model trained
on the other folds, so every prediction is out-of-fold.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class CrossFit:
    """Out-of-fold ``predictions``, their ``quality`` metric (None if undefined) and a ``model`` fit on all data."""

    predictions: DataFrame
    quality: float | None
    model: Any


def fold_index_sql(description: str, num_folds: int) -> str:
    """Return SQL for a description's zero-based fold index. Non-nullable, so no null filter is pushed to the scan."""
    return f"coalesce(CAST(pmod(xxhash64({description}), {num_folds}) AS int), 0)"
