"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all labelled documents. The weights are fitted on a bounded sample by
FTRL-Proximal with elastic-net penalties (McMahan et al., 2013). Probabilities are calibrated by temperature
scaling on a held-out split of the sample (Guo, Pleiss, Sun and Weinberger, 2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint_and_count
from termlink.llm.batches import (
    map_batches,
    counts_to_offsets,
    sum_vectors,
    train_and_average,
)
from termlink.llm.documents import DOC_ID, TEXT
from termlink.llm.housekeeping import releasing_intermediates
from termlink.llm.words import changes, combine_hashes, encode_utf8

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_TEMPERATURES = np.geomspace(1 / 16, 16, 129)
_BATCH_BYTES = 128 * 1024
_DOCUMENTS_PER_SHARD = 2500


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. ``sample_size`` caps the number of documents used for training and calibration.

    The sample is roughly balanced across languages. The model has ``2 ** feature_bits`` weights per language.
    """

    longest_ngram: int = 4
    feature_bits: int = 18
    sample_size: int = 20_000
    calibration_percent: int = 15
    epochs: int = 3
    learning_rate: float = 1.0
    rate_smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model; ``weights`` has a row per feature and a column per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for each input row.

        Prediction uses the full text and no other column. The result is 'und' with score 0 if the text is null
        or has no letters, or if the model had no training data. Ties go to the language that sorts first.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights / np.float32(self.temperature))
        )
        labels = np.array([*self.languages, UNDETERMINED])
        settings = self.settings

        def classify(batch: pa.RecordBatch) -> dict:
            probabilities = np.exp(
                _log_softmax(_logits(batch["text"], settings, *broadcast_model.value))
            )
            probabilities = np.pad(probabilities, ((0, 0), (0, 1)))
            predicted = np.where(
                batch["has_letter"].to_numpy(zero_copy_only=False),
                probabilities.argmax(axis=1),
                -1,
            )
            return {
                "lang_pred": labels[predicted],
                "score": probabilities[np.arange(len(predicted)), predicted],
            }

        texts = docs.selectExpr(DOC_ID, TEXT).withColumn(
            "has_letter", F.expr(_HAS_LETTER)
        )
        return map_batches(
            texts, classify, "doc_id long, lang_pred string, score double", _BATCH_BYTES
        )


@releasing_intermediates
def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``. Rows with no language or no letters are ignored; duplicates are counted."""
    examples = docs.selectExpr(TEXT, "CAST(lang AS string) AS lang").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    language_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    idf = _inverse_document_frequencies(
        examples, sum(language_counts.values()), settings
    )
    if not language_counts:
        return LanguageIdentifier(
            settings, (), idf, np.zeros((len(idf), 0), np.float32)
        )

    sample, sample_count = checkpoint_and_count(
        _balanced_sample(examples, language_counts, settings)
    )
    # Each shard sends a full model per epoch, so derive the shard count from the sample size, not the partition count.
    shard_count = sample_count // _DOCUMENTS_PER_SHARD + 1
    shards = sample.filter("NOT calibrates").repartition(
        shard_count, F.pmod(F.hash("draw"), F.lit(shard_count))
    )
    weights = _fit_weights(
        shards.sortWithinPartitions(F.xxhash64("draw")),
        idf,
        len(language_counts),
        settings,
    )
    temperature = _fit_temperature(sample.filter("calibrates"), idf, weights, settings)
    return LanguageIdentifier(
        settings, tuple(language_counts), idf, weights, temperature
    )


def ngram_counts(texts: pa.Array, settings: LanguageSettings) -> Features:
    """Count the hashed character n-grams in each text, after lower-casing it and padding both ends with a space."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in encode_utf8(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint64) << settings.feature_bits,
        list(map(len, padded)),
    )
    key_type = np.min_scalar_type(len(padded) << settings.feature_bits)

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for offset in range(settings.longest_ngram):
        hashes = combine_hashes(hashes[:-1], code_points[offset:])
        start_rows = row_bits[: len(hashes)]
        keys.append(
            (start_rows | hashes >> (64 - settings.feature_bits)).astype(key_type)[
                start_rows == row_bits[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(changes(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    columns = distinct_keys & ((1 << settings.feature_bits) - 1)
    return Features(
        distinct_keys >> settings.feature_bits,
        columns,
        np.diff(run_starts, append=len(keys)),
    )


def tf_idf(texts: pa.Array, settings: LanguageSettings, idf: np.ndarray) -> Features:
    """Compute TF-IDF features with logarithmic term frequencies and L2-normalised rows."""
    rows, columns, counts = ngram_counts(texts, settings)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[columns]
    return Features(
        rows,
        columns,
        values / np.sqrt(np.bincount(rows, values * values), dtype=np.float32)[rows],
    )


def _inverse_document_frequencies(
    examples: DataFrame, doc_count: int, settings: LanguageSettings
) -> np.ndarray:
    def count_document_frequencies(batches) -> np.ndarray:
        frequencies = np.zeros(1 << settings.feature_bits, np.int64)
        for batch in batches:
            np.add.at(frequencies, ngram_counts(batch["text"], settings).columns, 1)
        return frequencies

    frequencies = sum_vectors(
        examples.select("text"),
        count_document_frequencies,
        1 << settings.feature_bits,
        _BATCH_BYTES,
    )
    return (1 + np.log((1 + doc_count) / (1 + frequencies))).astype(np.float32)


def _balanced_sample(
    examples: DataFrame, language_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample at most ``sample_size`` distinct examples by content hash, and add a ``label`` index.

    Each hash is scaled by its language's row count, so all languages have about as many rows below any threshold.
    """
    label = (F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    class_size = F.get(F.lit(list(language_counts.values())), label)
    # Languages with very few examples need them all for training.
    is_calibration = (
        F.pmod(F.hash("text"), F.lit(100)) < settings.calibration_percent
    ) & (class_size >= 20)
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("text", "lang"), 1).cast("double") * class_size
    )
    candidates = examples.select(
        "text",
        label.alias("label"),
        is_calibration.alias("calibrates"),
        sample_key.alias("draw"),
    )
    threshold = (
        candidates.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(settings.sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return candidates.filter(F.col("draw") <= threshold).distinct()


def _fit_weights(
    shards: DataFrame, idf: np.ndarray, class_count: int, settings: LanguageSettings
) -> np.ndarray:
    """Fit the weights by running FTRL on every shard and averaging its z and n accumulators after each epoch."""

    def train_batch(state: np.ndarray, batch: pa.RecordBatch) -> int:
        z_accumulator, n_accumulator = state
        rows, columns, values = tf_idf(batch["text"], settings, idf)
        row_offsets = counts_to_offsets(np.bincount(rows))
        for label, start, end in zip(
            batch["label"].to_numpy(), row_offsets, row_offsets[1:]
        ):
            feature_ids = columns[start:end]
            z = z_accumulator.take(feature_ids, axis=0)
            n = n_accumulator.take(feature_ids, axis=0)
            weights = _proximal_weights(z, n, settings)
            errors = np.exp(_log_softmax(values[start:end] @ weights))
            errors[label] -= 1
            gradient = np.outer(values[start:end], errors)
            new_n = n + gradient * gradient
            z_accumulator[feature_ids] = (
                z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate * weights
            )
            n_accumulator[feature_ids] = new_n
        return batch.num_rows

    state = np.zeros((2, len(idf), class_count), np.float32)
    for _ in range(settings.epochs):
        state = train_and_average(
            shards.select("text", "label"), state, train_batch, _BATCH_BYTES
        )
    return _proximal_weights(*state, settings)


def _proximal_weights(
    z: np.ndarray, n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute the closed-form weights from the FTRL accumulators. A weight is exactly zero where ``abs(z) <= l1``."""
    denominator = (
        settings.rate_smoothing + np.sqrt(n)
    ) / settings.learning_rate + settings.l2
    return (np.clip(z, -settings.l1, settings.l1) - z) / denominator


def _fit_temperature(
    examples: DataFrame,
    idf: np.ndarray,
    weights: np.ndarray,
    settings: LanguageSettings,
) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed by Laplace's rule of succession; otherwise an error-free set would drive the temperature to 0.
    """

    def sum_losses(batches) -> np.ndarray:
        sums = np.zeros((3, len(_TEMPERATURES)))
        for batch in batches:
            logits = _logits(batch["text"], settings, idf, weights)
            labels = batch["label"].to_numpy()
            for n, temperature in enumerate(_TEMPERATURES):
                losses = -_log_softmax(logits / temperature)
                sums[:, n] += (
                    len(labels),
                    losses[np.arange(len(labels)), labels].sum(),
                    losses.mean(axis=1).sum(),
                )
        return sums.ravel()

    counts, label_loss, uniform_loss = sum_vectors(
        examples, sum_losses, 3 * len(_TEMPERATURES), _BATCH_BYTES
    ).reshape(3, -1)
    smoothing = 1 / (counts + 2)
    return (
        float(
            _TEMPERATURES[
                np.argmin((1 - smoothing) * label_loss + smoothing * uniform_loss)
            ]
        )
        if counts.any()
        else 1.0
    )


def _logits(
    texts: pa.Array, settings: LanguageSettings, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    rows, columns, values = tf_idf(texts, settings, idf)
    terms = weights.take(columns, axis=0) * values[:, None]
    return np.add.reduceat(terms, np.flatnonzero(changes(rows)), axis=0).astype(
        np.float64
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
