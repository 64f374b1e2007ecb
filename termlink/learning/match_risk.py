"""Estimates the probability that a proposed match is incorrect, using logistic regression on string similarity."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint_and_measure
from termlink.execution.parallel import run_concurrently, repartition_by_row_count
from termlink.functions.quantities import extract_number_set
from termlink.functions.safety import confusable, qualifier_differs
from termlink.functions.tokens import extract_distinct_matches
from termlink.learning import CrossFit, fold_index_sql
from termlink.operators.reviews import labelled_pairs
from termlink.rules import Rules
from termlink.similarity.measures import PARTIAL_RATIO, TOKEN_SET, TOKEN_SORT
from termlink.similarity.pairs import score

# Each feature lies between 0 and 1.
_FEATURES = (
    "token_set / 100",
    "token_sort / 100",
    "lead_word / 100",
    "lead_word >= 80",
    "text_numbers = term_numbers",
    "size(term_numbers) = 0",
    "size(term_numbers) = 0 AND lead_word >= 80",
    "size(array_except(term_numbers, text_numbers)) > 0",
    "arrays_overlap(term_numbers, text_numbers)",
    "size(array_except(term_words, text_words)) / greatest(size(term_words), 1)",
    "size(array_except(text_words, term_words)) / greatest(size(text_words), 1)",
    "confusable",
    "qualifier_differs",
)
_REGULARISATION = 0.002
_CURVE_STEPS = 1000


@dataclass(frozen=True)
class RiskModel:
    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(_FEATURES)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``risk`` column between 0 and 1. Expects lower-cased ``description`` and ``match_term`` columns."""
        return _with_features(pairs).selectExpr(
            *pairs.columns, f"{self.risk_sql} AS risk"
        )

    @property
    def risk_sql(self) -> str:
        terms = (f"{weight}D * features[{n}]" for n, weight in enumerate(self.weights))
        return f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))"

    def save(self, spark: SparkSession, path: str) -> None:
        weights = ", ".join(f"{weight}D" for weight in self.weights)
        spark.sql(
            f"SELECT {self.intercept}D AS intercept, array({weights}) AS weights"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        row = spark.read.parquet(path).first()
        return cls(row.intercept, tuple(row.weights))


def learn_match_risk(reviews: DataFrame, folds: int = 3) -> CrossFit:
    """Predict out-of-fold ``risk`` for each distinct lower-cased reviewed pair. The quality metric is ROC AUC."""
    lowercased = reviews.withColumns(
        {name: F.lower(name) for name in ("description", "match_term")}
    )
    pairs = _with_features(
        repartition_by_row_count(
            labelled_pairs(lowercased), "description", "match_term"
        )
    )
    # Model n holds out fold n. The last index matches no fold, so that model trains on all examples.
    held_out_folds = range(folds + 1)
    examples, counts = checkpoint_and_measure(
        pairs.selectExpr("*", f"{fold_index_sql('description', folds)} AS fold"),
        **{f"wrong_{n}": f"count_if(fold != {n} AND wrong)" for n in held_out_folds},
        **{
            f"right_{n}": f"count_if(fold != {n} AND NOT wrong)" for n in held_out_folds
        },
    )
    fit_tasks = (
        partial(
            _fit,
            examples.filter(f"fold != {n}"),
            counts[f"wrong_{n}"],
            counts[f"right_{n}"],
        )
        for n in held_out_folds
    )
    *fold_models, full_model = run_concurrently(reviews.sparkSession, *fit_tasks)

    risk_sql = f"CASE fold {' '.join(f'WHEN {n} THEN {model.risk_sql}' for n, model in enumerate(fold_models))} END"
    predictions = examples.selectExpr(
        "description", "match_term", "wrong", f"{risk_sql} AS risk"
    )
    return CrossFit(predictions, area_under_roc(predictions), full_model)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Approximate ROC AUC from a fixed-size histogram of ``risk``, with ``wrong`` as the positive class."""
    bins = predictions.groupBy(F.expr(f"floor(risk * {_CURVE_STEPS}) AS step"))
    concordant_pairs = total_negatives = total_positives = 0
    for _, positives, negatives in sorted(
        bins.agg(F.expr("count_if(wrong)"), F.expr("count_if(NOT wrong)")).collect()
    ):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_negatives = total_negatives + negatives
        total_positives = total_positives + positives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    lead_word = F.regexp_extract("match_term", r"\p{L}+", 0)
    feature_inputs = {
        "token_set": score("description", "match_term", TOKEN_SET),
        "token_sort": score("description", "match_term", TOKEN_SORT),
        "lead_word": score(lead_word, "description", PARTIAL_RATIO),
        "text_numbers": extract_number_set("description"),
        "term_numbers": extract_number_set("match_term"),
        "text_words": extract_distinct_matches("description", r"\p{L}{2,}"),
        "term_words": extract_distinct_matches("match_term", r"\p{L}{2,}"),
        "confusable": confusable("description", "match_term", Rules()),
        "qualifier_differs": qualifier_differs("description", "match_term", Rules()),
    }
    features_sql = ", ".join(f"CAST({feature} AS double)" for feature in _FEATURES)
    return pairs.withColumns(feature_inputs).selectExpr(
        *pairs.columns, f"array({features_sql}) AS features"
    )


def _fit(examples: DataFrame, wrong: int, right: int) -> RiskModel:
    if not wrong or not right:
        return RiskModel(math.log((wrong + 1) / (right + 1)))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION, tol=1e-2
    )
    model = regression.fit(
        examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.expr("double(wrong) AS label"),
        )
    )
    # Round the coefficients because their last digits depend on task completion order.
    return RiskModel(
        round(model.intercept, 4),
        tuple(round(float(weight), 4) for weight in model.coefficients),
    )
