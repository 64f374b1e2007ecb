"""Document-level and host-level quality filters, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint, checkpoint_and_measure
from termlink.llm.documents import (
    DOC_ID,
    TEXT,
    TEXT_KEY,
    WORDS,
    build_lookup,
    drop_rejected,
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate above which an entire host is rejected."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    min_mean_word_length: float = 2
    max_mean_word_length: float = 20
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, str]:
        """Return each rule's SQL failure condition over the columns of ``compute_text_measures``."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeated_word_percent} * n_words",
            "symbol_heavy": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "duplicate_lines": f"100 * n_dup_lines > {self.max_duplicate_line_percent} * n_lines",
            "odd_word_length": (
                f"word_chars NOT BETWEEN {self.min_mean_word_length} * n_words "
                f"AND {self.max_mean_word_length} * n_words"
            ),
        }


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each input row's quality metrics, per-rule failure flags, host status and ``kept`` flag.

    A document is kept if it passes every rule and its host, read from ``host_col``, is not rejected.
    Null and empty texts have no words and fail as too short. Documents with a null host skip the host
    check. Duplicate rows each count towards their host's totals. Empty input produces empty output.
    """
    conditions = rules.failures()
    flags = {name: F.expr(condition) for name, condition in conditions.items()}
    flagged = checkpoint(
        compute_text_measures(docs, f"`{host_col}` AS host")
    ).withColumns(flags)
    flagged = flagged.withColumn("rule_failed", F.expr(" OR ".join(conditions)))
    hosts = build_lookup(
        evaluate_hosts(flagged, rules).select(
            "host", "host_failure_rate", "host_rejected"
        )
    )
    evaluated = hosts.join(flagged, ["host"], "left").fillna({"host_rejected": False})
    return evaluated.withColumn("kept", F.expr("NOT rule_failed AND NOT host_rejected"))


def filter_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return drop_rejected(
        docs,
        evaluate_quality(docs, host_col, rules)
        .filter("NOT kept")
        .withColumnRenamed("host", host_col),
        host_col,
    )


def compute_text_measures(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Compute the per-row metrics used by the quality rules, also selecting the SQL expressions in ``extra_exprs``."""
    texts = docs.selectExpr(DOC_ID, TEXT_KEY, *extra_exprs, TEXT)
    tokenised = texts.selectExpr(
        "*",
        f"{WORDS} AS words",
        r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words", REPEAT_WINDOW),
    }
    return tokenised.select(
        *texts.columns[:-1],
        *(F.expr(sql).cast("long").alias(name) for name, sql in metrics.items()),
    )


def evaluate_hosts(
    flagged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``evaluate_quality`` rows by host into failure counts, a smoothed failure rate and a rejection flag.

    The rate is the posterior mean under a beta prior fitted to all hosts. Hosts with few documents
    shrink towards the prior mean, so a few bad pages do not cause a rejection.
    """
    hosts, moments = checkpoint_and_measure(
        flagged.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if("rule_failed").alias("n_failed"),
            *(F.count_if(rule).alias(f"n_{rule}") for rule in rules.failures()),
        ),
        mean="coalesce(avg(n_failed / n_docs), 0)",
        variance="coalesce(var_pop(n_failed / n_docs), 0)",
        noise="coalesce(avg(1 / n_docs), 1)",
    )
    alpha, beta = estimate_beta_prior(**moments)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def estimate_beta_prior(
    mean: float,
    variance: float,
    noise: float,
    min_strength: float = 2,
    max_strength: float = 1000,
) -> tuple[float, float]:
    """Estimate beta-binomial (alpha, beta) from raw host failure rates by the method of moments (Kleinman, 1973).

    ``noise`` is the mean of 1 / document count: the fraction of the maximum variance explained by sampling
    alone. Hosts are weighted equally, so the largest does not dominate the prior. The prior's effective
    sample size is clamped between ``min_strength`` and ``max_strength`` documents, which keeps it proper
    when between-host variance is maximal or zero.
    """
    correlation = 0.0
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    # Round so that Spark's floating-point summation order cannot change which hosts are rejected.
    return round(mean * strength, 8), round((1 - mean) * strength, 8)


def _repeated_word_count_sql(words_col: str, ngram_size: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams of length ``ngram_size``.

    Sorting makes equal n-grams adjacent. Most texts skip the sort because their n-gram hashes are all distinct.
    """
    starts = f"sequence(1, size({words_col}) - {ngram_size - 1})"
    ngram = f"slice({words_col}, i, {ngram_size})"
    distinct_hashes = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({ngram}))))"
    )
    sorted_ngrams = f"sort_array(transform({starts}, i -> struct(array_join({ngram}, ' ') AS phrase, i AS start)))"
    is_duplicate = (
        "w.phrase = get(windows, n - 1).phrase OR w.phrase = get(windows, n + 1).phrase"
    )
    repeat_starts = _let(
        "windows",
        sorted_ngrams,
        f"sort_array(filter(windows, (w, n) -> {is_duplicate}).start)",
    )
    newly_covered = f"transform(repeats, (start, n) -> least({ngram_size}, start - get(repeats, n - 1)))"
    n_covered = _let(
        "repeats",
        repeat_starts,
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    return (
        f"CASE WHEN size({words_col}) <= {ngram_size} THEN 0 WHEN {distinct_hashes} = size({words_col}) - {ngram_size - 1} THEN 0 "
        f"ELSE {n_covered} END"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once, even if ``body`` uses ``name`` inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
