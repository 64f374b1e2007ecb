"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document is sampled 0 to ``max_copies`` times. Among the distributions that meet every source's target
word count, the mix minimises the KL divergence from sampling each document once on average. The solution
is an exponential tilt: a document's sampling rate is ``max_copies * sigmoid(source tilt + trait tilts .
traits)``. Traits are document features (covariates) whose word-weighted corpus means should be preserved as
the source proportions change. The tilts are found by minimising the convex dual with Newton's method.
"""

import warnings
from collections.abc import Sequence
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, null_safe_join
from termlink.execution.lineage import checkpoint, checkpoint_and_measure
from termlink.llm.documents import DOC_ID, TEXT_KEY, WORDS, join_decisions, build_lookup
from termlink.llm.housekeeping import releasing_intermediates

# Source targets are hard constraints. This ridge penalty makes traits soft constraints, so a solution always
# exists and an infeasible trait mean cannot drive sampling rates to zero at one end of the trait's range.
_TRAIT_RIDGE = 0.2
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_ROWS_PER_BIN = 2000


@releasing_intermediates
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    traits: Sequence[str] = ("ln(1 + size)",),
    seed: int = 0,
) -> DataFrame:
    """Return ``size`` (in words), ``source_size``, ``target``, ``rate`` and integer ``copies`` for each input row.

    ``weights`` has columns ``source`` and ``weight``. The corpus word count is allocated to sources by weight;
    each target is capped at ``max_copies`` times the source size, and the excess is redistributed. Null is a
    valid source, and sources without a positive weight are not sampled. ``traits`` are SQL expressions over the
    columns of ``docs`` and ``size``; null trait values are imputed with the mean.

    Each source's word count is within half a document of its target. Texts that are null or have no words get
    no copies. Duplicate rows are sampled as one document of their combined size, so they get the same number
    of copies. Empty input yields empty output.
    """
    if max_copies < 1:
        raise ValueError("At least one copy must be allowed")
    trait_cols = [f"trait_{n}" for n in range(len(traits))]
    features, row_count = _measure(docs, dict(zip(trait_cols, traits)))
    strata = checkpoint(
        features.groupBy("source", *trait_cols).agg(F.sum("size").alias("words"))
    )
    sources, trait_tilts = _solve_dual(
        strata, _targets(strata, weights, max_copies), trait_cols, max_copies
    )

    join_keys = ["doc_id", "text_key", "source", *trait_cols]
    units = features.groupBy(*join_keys, "size").agg(F.sum("size").alias("words"))
    units = sources.join(units, ["source"], null_safe=True)
    rate = F.when(
        F.col("size") > 0, F.round(_rate(trait_cols, trait_tilts, max_copies), 9)
    ).otherwise(0.0)
    copies = build_lookup(
        _round_rates_to_copies(
            checkpoint(units.withColumn("rate", rate)), row_count, seed
        ).drop("size")
    )
    plan = copies.join(features, join_keys, null_safe=True)
    return plan.select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as the plan from ``plan_mix`` specifies."""
    copies = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "text_key", "source")
        .agg(F.max("copies").alias("copies"))
    )
    sampled = join_decisions(docs, copies, ["source"], "inner")
    return sampled.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.*"
    )


def _measure(docs: DataFrame, traits: dict[str, str]) -> tuple[DataFrame, int]:
    """Return document features (without text) and the row count. Traits are standardised, weighted by word count."""
    trait_exprs = [
        f"nanvl(CAST({sql} AS double), NULL) AS {name}" for name, sql in traits.items()
    ]
    moments = {
        f"{name}_{power}": f"coalesce(try_divide(sum(size * pow({name}, {power})), sum(size * pow({name}, 0))), 0)"
        for name in traits
        for power in (1, 2)
    }
    docs_with_size = docs.withColumn("size", F.expr(f"CAST(size({WORDS}) AS bigint)"))
    features, metrics = checkpoint_and_measure(
        docs_with_size.selectExpr(DOC_ID, TEXT_KEY, "source", "size", *trait_exprs),
        row_count="count(1)",
        **moments,
    )
    for name in traits:
        # Round so that Spark's floating-point summation order cannot affect the sampling rates.
        mean, mean_square = (
            float(f"{metrics[f'{name}_{power}']:.9g}") for power in (1, 2)
        )
        variance = mean_square - mean * mean
        scale = variance**-0.5 if variance > 1e-7 * mean_square else 0.0
        features = features.withColumn(
            name, F.coalesce((F.col(name) - mean) * scale, F.lit(0.0))
        )
    return features, metrics["row_count"]


def _targets(strata: DataFrame, weights: DataFrame, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until the capped targets sum to the corpus size."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = checkpoint(
        null_safe_join(sizes, source_weights.hint("merge"), ["source"], "left").fillna(
            {"weight": 0}
        )
    )
    cap = F.col("source_size") * max_copies

    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_words, uncapped_weight = sources.agg(
            F.sum(F.col("source_size") - F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= level * (
            1 + 1e-12
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = remaining_words / uncapped_weight


def _solve_dual(
    strata: DataFrame, targets: DataFrame, trait_cols: list[str], max_copies: int
) -> tuple[Lookup, np.ndarray]:
    """Solve the dual problem, returning the sources with their ``tilt`` and the trait tilts.

    The source block of the Hessian is diagonal, so Spark can eliminate any number of sources, and only the
    Schur complement (one row per trait) is collected. Step damping is based on self-concordance (Bach, 2010).
    """
    ratio = f"try_divide(target, {max_copies} * source_size)"
    initial_tilt = F.expr(
        f"CASE WHEN {ratio} > 0 AND {ratio} < 1 - 1e-9 THEN ln({ratio} / (1 - {ratio})) END"
    )
    sources = build_lookup(
        targets.withColumn("tilt", initial_tilt), total="coalesce(sum(target), 0)"
    )
    ridge = _TRAIT_RIDGE * max(sources.measured["total"], 1)
    trait_tilts = np.zeros(len(trait_cols))

    for _ in range(_MAX_NEWTON_STEPS):
        joined = sources.join(strata, ["source"], null_safe=True)
        derivatives = _compute_derivatives(
            joined, _rate(trait_cols, trait_tilts, max_copies), trait_cols, max_copies
        )
        metrics = derivatives.measured
        schur = np.array(
            [metrics[f"{a}_{b}"] for a in trait_cols for b in trait_cols]
        ).reshape(len(trait_cols), len(trait_cols))
        gradient = (
            np.array([metrics[name] for name in trait_cols]) + ridge * trait_tilts
        )
        trait_steps = -np.linalg.solve(
            schur + ridge * np.eye(len(trait_cols)), gradient
        )

        step_bound = metrics["own_step"] + sum(
            2 * abs(step) * metrics[f"{name}_range"]
            for name, step in zip(trait_cols, trait_steps)
        )
        if step_bound < _TOLERANCE:
            return sources, trait_tilts
        damping = log1p(step_bound) / step_bound
        residual = " + ".join(
            [
                "excess",
                *(
                    f"{name}_slope * {step}D"
                    for name, step in zip(trait_cols, trait_steps)
                ),
            ]
        )
        tilt = f"tilt - {damping}D * coalesce(try_divide({residual}, slope), 0) AS tilt"
        sources = derivatives.view("source", "source_size", "target", tilt)
        trait_tilts = trait_tilts + damping * trait_steps
    warnings.warn(
        "Entropy balancing has not converged; traits are only partly balanced",
        stacklevel=3,
    )
    return sources, trait_tilts


def _compute_derivatives(
    strata: DataFrame, rate: Column, trait_cols: list[str], max_copies: int
) -> Lookup:
    """Compute the dual's gradient and Hessian per source, plus their totals with the source tilts eliminated."""
    expected_words = F.col("words") * F.col("rate")
    slope = expected_words * (1 - F.col("rate") / max_copies)
    trait_pairs = [(a, b) for a in trait_cols for b in trait_cols]
    by_source = (
        strata.withColumn("rate", rate)
        .groupBy("source", "source_size", "target", "tilt")
        .agg(
            (F.sum(expected_words) - F.col("target")).alias("excess"),
            F.sum(slope).alias("slope"),
            *(
                F.sum(expected_words * F.col(name)).alias(f"{name}_excess")
                for name in trait_cols
            ),
            *(F.sum(slope * F.col(name)).alias(f"{name}_slope") for name in trait_cols),
            *(
                F.max(F.when(F.col("words") > 0, F.abs(name))).alias(f"{name}_range")
                for name in trait_cols
            ),
            *(
                F.sum(slope * F.col(a) * F.col(b)).alias(f"{a}_{b}")
                for a, b in trait_pairs
            ),
        )
    )

    def build_schur_expr(term: str, left: str, right: str) -> str:
        return f"coalesce(sum({term} - coalesce(try_divide({left} * {right}, slope), 0)), 0)"

    return build_lookup(
        by_source,
        own_step="coalesce(max(abs(try_divide(excess, slope))), 0)",
        **{
            name: build_schur_expr(f"{name}_excess", f"{name}_slope", "excess")
            for name in trait_cols
        },
        **{f"{name}_range": f"coalesce(max({name}_range), 0)" for name in trait_cols},
        **{
            f"{a}_{b}": build_schur_expr(f"{a}_{b}", f"{a}_slope", f"{b}_slope")
            for a, b in trait_pairs
        },
    )


def _rate(trait_cols: list[str], trait_tilts: np.ndarray, max_copies: int) -> Column:
    """Return the sampling rate. Sources with a null tilt get 0 if their target is 0, otherwise ``max_copies``."""
    tilt = sum(
        (F.col(name) * float(value) for name, value in zip(trait_cols, trait_tilts)),
        F.col("tilt"),
    )
    return F.coalesce(max_copies / (1 + F.exp(-tilt)), F.signum("target") * max_copies)


def _round_rates_to_copies(units: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add ``copies``: the rate rounded down, plus one for documents selected by Pareto sampling (Rosén, 1997).

    Each source's documents are ranked by a hash-based key that favours rates with a large fractional part. Extra
    copies are assigned in that order while they fit the target, then to the document that best fills the remaining
    gap. Ranking keys are binned to avoid sorting an entire source in one task.
    """
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 12)
    uniform = (hash_bits + 0.5) / float(1 << 52)
    fraction = F.col("rate") % 1
    rank_key = F.log(uniform / (1 - uniform)) - F.log(fraction / (1 - fraction))
    units = units.withColumns({"draw": rank_key, "copies": F.floor("rate").cast("int")})
    units = units.withColumn(
        "bin", F.floor(F.col("draw") * (row_count // _ROWS_PER_BIN + 16))
    )

    source_window = Window.partitionBy("source")
    candidate_words = F.sum(
        F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)
    ).alias("queued")
    bins = units.groupBy("source", "bin").agg(
        candidate_words, F.sum(F.col("words") * F.col("copies")).alias("certain")
    )
    offset = (
        F.sum("certain").over(source_window)
        + F.sum("queued").over(source_window.orderBy("bin"))
        - F.col("queued")
    )
    bins = bins.select("source", "bin", offset.alias("before"))

    candidates = null_safe_join(
        units.filter("bin IS NOT NULL"), bins.hint("merge"), ["source", "bin"]
    )
    running_total = F.col("before") + F.sum("words").over(
        Window.partitionBy("source", "bin").orderBy("draw")
    )
    candidates = checkpoint(
        candidates.withColumn("room", F.col("target") - running_total).drop("before")
    )

    gap = (F.col("target") - F.sum(F.col("words") * F.col("copies"))).alias("gap")
    allocated = candidates.withColumn(
        "copies", F.expr("copies + CAST(room >= 0 AS int)")
    )
    allocated = allocated.unionByName(
        units.filter("bin IS NULL"), allowMissingColumns=True
    )
    gaps = build_lookup(allocated.groupBy("source", "target").agg(gap).drop("target"))
    eligible = gaps.join(
        candidates.filter("room < 0"), ["source"], null_safe=True
    ).filter("abs(gap - words) < gap")
    best_fits = build_lookup(
        eligible.groupBy("source").agg(
            F.expr("min(struct(abs(gap - words), draw)).draw AS filler")
        )
    )
    with_best_fit = best_fits.join(allocated, ["source"], "left", null_safe=True)
    final_copies = F.expr("copies + CAST(coalesce(draw = filler, false) AS int)")
    return with_best_fit.withColumn("copies", final_copies).drop(
        "words", "tilt", "draw", "bin", "room", "filler"
    )
