"""Score documents with a log-bilinear language model trained on the full corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. The network
predicts a symbol: the end token, a shortlisted frequent word, or the suffix class of any other word.
Within a class, word probabilities use add-one smoothing, with one pseudocount reserved for unseen words.
Probabilities therefore sum to 1 over an open vocabulary while the network size stays fixed.

Word counts are stored in a DataFrame. A bounded head vocabulary of frequent words is broadcast, and only
each document's rare words are joined, which also avoids join skew from frequent words.
"""

from dataclasses import dataclass
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import left_merge_join
from termlink.execution.lineage import checkpoint
from termlink.llm.batches import (
    to_list_array,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    train_and_average,
)
from termlink.llm.documents import DOC_ID, TEXT, with_row_ids
from termlink.llm.log_bilinear import (
    CONTEXT_SIZE,
    NOISE_GROUP_SIZE,
    LogBilinear,
    ModelShape,
)
from termlink.llm.words import TokenisedTexts, hash_strings

_END_SYMBOL = 0
_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. Each epoch visits every token once, split over ``averagings`` rounds."""

    shortlist: int = 256
    ending_classes: int = 512
    dimensions: int = 16
    noise_draws: int = 16
    epochs: int = 1
    averagings: int = 3
    step_tokens: int = 1024
    learning_rate: float = 0.1
    head_words: int = 1 << 18
    seed: int = 0


class HeadVocabulary(NamedTuple):
    """The most frequent words, sorted by hash. Words outside the shortlist use their suffix class symbol."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``shares`` holds each symbol's total add-one smoothed count, including unseen words."""

    settings: ModelSettings
    parameters: np.ndarray
    shares: np.ndarray
    head: HeadVocabulary
    rare_words: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, two log10 probabilities and ``perplexity`` for each input row.

        ``score`` comes from the model and ``base_score`` from an add-one smoothed unigram baseline. Null or
        empty text counts as one end token. A model fitted on empty input scores every token as unknown.
        """
        head_scores = with_row_ids(self._score_in_tasks(docs.selectExpr(DOC_ID, TEXT)))
        rare = head_scores.select("row_id", F.explode("rare").alias("token")).join(
            self.rare_words.hint("merge"), "token"
        )
        rare_stats = rare.groupBy("row_id").agg(
            F.expr("count(1) AS n_rare"), F.expr("sum(log10(count + 1)) AS rare_logs")
        )
        log_unigram_total = log10(self.train_tokens + self.distinct_tokens + 1)
        scored = left_merge_join(
            head_scores.drop("rare"), rare_stats, "row_id"
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            f"count_logs + coalesce(rare_logs, 0) - n_tokens * {log_unigram_total}D AS base_score",
            "score + coalesce(rare_logs, 0) AS score",
        )
        return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))

    def _score_in_tasks(self, texts: DataFrame) -> DataFrame:
        """Compute partial scores, treating words outside the head vocabulary as unseen and listing them in ``rare``."""
        head_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(self.head))
        settings = self.settings
        symbol_counts = self.shares
        network = LogBilinear(
            ModelShape(len(symbol_counts), settings.dimensions), self.parameters
        )

        def score_batch(batch: pa.RecordBatch) -> dict:
            words = TokenisedTexts(batch["text"], lower=True)
            counts, symbols = _look_up(
                words, HeadVocabulary(*head_broadcast.value), settings
            )
            log_probs = network.log_probabilities(
                *_build_examples(words, symbols)
            ) / np.log(10)

            def sum_by_text(word_values: np.ndarray) -> np.ndarray:
                return np.bincount(
                    words.text_numbers, word_values[words.codes], batch.num_rows
                )

            rare_indices = np.flatnonzero((counts == 0)[words.codes])
            rare_counts = words.count_by_text(rare_indices)
            in_class_log_probs = sum_by_text(
                np.log10((counts + 1) / symbol_counts[symbols])
            )
            return {
                "n_tokens": words.counts + 1,
                "n_known": words.counts
                - rare_counts
                + (symbol_counts[_END_SYMBOL] > 1),
                "count_logs": sum_by_text(np.log10(counts + 1))
                + np.log10(symbol_counts[_END_SYMBOL]),
                "score": np.add.reduceat(
                    log_probs, counts_to_offsets(words.counts + 1)[:-1]
                )
                + in_class_log_probs,
                "rare": to_list_array(words.hashes[rare_indices], rare_counts),
            }

        schema = "doc_id long, n_tokens long, n_known long, count_logs double, score double, rare array<long>"
        return map_batches(texts, score_batch, schema)


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Fit a model on every token in ``text``. Null text is treated as empty; rows are not deduplicated."""
    texts = docs.selectExpr(TEXT)
    vocabulary = checkpoint(_count_words(texts, settings))
    totals = (
        vocabulary.groupBy("ending")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    suffix_symbols, token_counts, distinct_counts = (
        column.to_numpy() for column in totals.columns
    )
    text_count = texts.count()

    min_count = _min_head_count(vocabulary, settings.head_words)
    frequent = vocabulary.filter(F.col("count") >= min_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    hashes, symbols, counts = (
        frequent[name].to_numpy().copy() for name in ("token", "ending", "count")
    )
    top_k = min(settings.shortlist, len(hashes))

    symbol_counts = np.concatenate(
        [
            [text_count + 1],
            np.ones(settings.ending_classes, np.int64),
            counts[:top_k] + 1,
        ]
    )
    symbol_counts[suffix_symbols] += token_counts + distinct_counts
    np.subtract.at(symbol_counts, symbols[:top_k], counts[:top_k] + 1)
    symbols[:top_k] = 1 + settings.ending_classes + np.arange(top_k)
    hash_order = np.argsort(hashes)
    head = HeadVocabulary(hashes[hash_order], counts[hash_order], symbols[hash_order])

    return LanguageModel(
        settings,
        _train(texts, head, symbol_counts / symbol_counts.sum(), settings),
        symbol_counts,
        head,
        rare_words=vocabulary.filter(F.col("count") < min_count).select(
            "token", "count"
        ),
        train_tokens=int(token_counts.sum()) + text_count,
        distinct_tokens=int(distinct_counts.sum()) + (text_count > 0),
    )


def _count_words(texts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return each distinct word's 64-bit hash (``token``), suffix class symbol (``ending``) and ``count``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"], lower=True)
        suffix_symbols = _suffix_symbols(words, settings)
        return {
            "token": words.vocabulary_hashes,
            "ending": suffix_symbols,
            "count": np.bincount(words.codes),
        }

    batch_counts = map_batches(
        texts,
        count_batch,
        "token long, ending long, count long",
        batch_bytes=8 * 1024 * 1024,
    )
    return batch_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _min_head_count(vocabulary: DataFrame, capacity: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most ``capacity`` words."""
    for bit_length, num_words in sorted(
        vocabulary.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        capacity -= num_words
        if capacity < 0:
            return 1 << bit_length
    return 1


def _train(
    texts: DataFrame, head: HeadVocabulary, unigram: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    """Run AdaGrad on each partition with unigram noise, averaging the models after each round."""
    shape = ModelShape(len(unigram), settings.dimensions)
    head_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(head))
    log_expected_noise = np.log(settings.noise_draws * unigram).astype(np.float32)
    groups_per_step = ceil(settings.step_tokens / NOISE_GROUP_SIZE)

    def train_batch(state: np.ndarray, batch: pa.RecordBatch) -> int:
        parameters, squared_grad_sums = state
        words = TokenisedTexts(batch["text"], lower=True)
        contexts, targets = _build_examples(
            words, _look_up(words, HeadVocabulary(*head_broadcast.value), settings)[1]
        )
        # Seed from the data so that task retries are deterministic.
        rng = np.random.default_rng(
            [settings.seed, int(words.hashes.sum()), int(squared_grad_sums.sum())]
        )
        order = rng.permutation(len(targets))
        network = LogBilinear(shape, parameters)
        contexts = contexts.take(order, axis=0)
        targets = targets.take(order)
        steps = [
            slice(start, start + settings.step_tokens)
            for start in range(0, len(order), settings.step_tokens)
        ]
        noise_counts = rng.multinomial(
            len(steps) * groups_per_step * settings.noise_draws, unigram
        )
        all_noise = rng.permutation(np.repeat(np.arange(len(unigram)), noise_counts))
        for step, noise in zip(
            steps, all_noise.reshape(len(steps), groups_per_step, -1)
        ):
            noise = noise[: ceil(len(targets[step]) / NOISE_GROUP_SIZE)]
            gradient = network.contrastive_gradient(
                contexts[step], targets[step], noise, log_expected_noise
            )
            squared_grad_sums += gradient * gradient
            parameters -= settings.learning_rate * gradient / np.sqrt(squared_grad_sums)
        return len(targets)

    initial_parameters = LogBilinear.initial_parameters(shape, unigram, settings.seed)
    state = np.stack([initial_parameters, np.ones_like(initial_parameters)])
    for epoch in range(settings.epochs):
        shard = F.pmod(F.xxhash64(F.lit(epoch), "text"), F.lit(settings.averagings))
        for shard_id in range(settings.averagings):
            state = train_and_average(
                texts.filter(shard == shard_id), state, train_batch
            )
    return state[0]


def _suffix_symbols(words: TokenisedTexts, settings: ModelSettings) -> np.ndarray:
    """Return each vocabulary word's suffix class symbol. The trailing bytes indicate language and punctuation."""
    suffixes = pc.binary_slice(
        words.vocabulary, -_SUFFIX_BYTES, np.iinfo(np.int32).max
    ).dictionary_encode()
    classes = (hash_strings(suffixes.dictionary) % settings.ending_classes).astype(
        np.int64
    )
    return 1 + classes[suffixes.indices.to_numpy()]


def _look_up(
    words: TokenisedTexts, head: HeadVocabulary, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary word's corpus count (0 if not in ``head``) and symbol."""
    hashes = words.vocabulary_hashes.view(np.int64)
    _, word_indices, head_indices = np.intersect1d(
        hashes, head.hashes, assume_unique=True, return_indices=True
    )
    counts = np.zeros(len(hashes), np.int64)
    symbols = _suffix_symbols(words, settings)
    counts[word_indices], symbols[word_indices] = (
        head.counts[head_indices],
        head.symbols[head_indices],
    )
    return counts, symbols


def _build_examples(
    words: TokenisedTexts, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context symbols and target symbol for every token. Texts are left-padded with end symbols."""
    text_starts = counts_to_offsets(words.counts + CONTEXT_SIZE + 1)
    stream = np.full(text_starts[-1], _END_SYMBOL)
    stream[concat_ranges(text_starts[:-1] + CONTEXT_SIZE, words.counts)] = symbols[
        words.codes
    ]
    positions = concat_ranges(text_starts[:-1] + CONTEXT_SIZE, words.counts + 1)
    return (
        np.column_stack(
            [stream[positions - lag] for lag in range(CONTEXT_SIZE, 0, -1)]
        ),
        stream[positions],
    )
