"""Predicts a substance for any text, using a nearest-centroid classifier on words and character 5-grams.

Each substance has two centroids, one for texts that start with its generic name and one for its brands, so
that a large number of brands cannot outweigh the generic name.

Training is a chain of aggregations and prediction is a join, so the model is stored as a table. The
models for all folds are trained in a single pass and identified by a ``model`` column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import repartition_by_row_count
from termlink.learning import CrossFit, fold_index_sql

# Every text has the empty-string feature, which counts examples per centroid and provides the fallback prediction.
_FEATURES = """array_distinct(concat(
    array(''),
    transform(regexp_extract_all(description, '[a-z][a-z0-9-]+', 0), word -> '#' || word),
    flatten(transform(regexp_extract_all(description, '[a-z]{3,}', 0),
                      word -> transform(sequence(1, length(word) - 2), n -> substring(' ' || word || ' ', n, 5))))))"""

# Miscoded examples grow with the number of labels, so both thresholds are relative. A centroid keeps a feature
# only if it occurs in a catalog name or its count reaches this fraction of its highest count in any centroid.
_MIN_PLAUSIBLE_SHARE = 0.03
# Features below this fraction of the maximum rarity (squared IDF), such as "tablets", are uninformative.
_MIN_INFORMATIVE_SHARE = 0.15

_CENTROID = ("model", "vtmid", "branded")

# Weights are scaled to integers so that results do not depend on summation order.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class SubstanceModel:
    """A nearest-centroid classifier. ``weights`` has one row per feature and centroid."""

    weights: DataFrame

    def label(self, texts: DataFrame) -> DataFrame:
        """Predict a ``vtmid``, with a ``confidence`` between 0 and 1, for each distinct lower-cased description."""
        weights_lookup = Lookup(self.weights.selectExpr("*", "0 AS model"))
        return _predict(
            texts.select("description").distinct(), weights_lookup, model="0"
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubstanceModel":
        return cls(spark.read.parquet(path))


def learn_substance(
    texts: DataFrame, ground_truth: DataFrame, catalog: Lookup, folds: int = 4
) -> CrossFit:
    """Train on catalog names and coded descriptions, then predict a substance for distinct ``description`` values.

    The quality metric is accuracy: the fraction of coded texts whose prediction matches any of their codes' substances.
    """
    labelled = ground_truth.selectExpr(
        "lower(description) AS description", "ws_id AS concept_id"
    )
    labelled = (
        catalog.join(labelled, ["concept_id"])
        .select("description", "vtmid")
        .dropna()
        .distinct()
    )
    names = (
        catalog.rows.filter("vtmid IS NOT NULL")
        .select("concept_name", "vtmid")
        .distinct()
    )
    # Model n holds out fold n. Catalog names are never held out, and the last model trains on all examples.
    examples = labelled.selectExpr(
        "*", f"{fold_index_sql('description', folds)} AS fold"
    ).union(names.selectExpr("*", "-1"))
    substances = catalog.rows.filter("concept_id = vtmid").selectExpr(
        "vtmid", "concept_name"
    )
    weights = Lookup(_train(examples, Lookup(substances), folds))

    predictions = checkpoint(
        _predict(texts, weights, model=fold_index_sql("description", folds))
    )
    (accuracy,) = (
        predictions.join(labelled.toDF("description", "coded_as"), "description")
        .groupBy("description")
        .agg(F.expr("bool_or(vtmid = coded_as) AS right"))
        .selectExpr("avg(int(right))")
        .first()
    )
    return CrossFit(
        predictions,
        accuracy,
        SubstanceModel(weights.rows.filter(f"model = {folds}").drop("model")),
    )


def _train(examples: DataFrame, substances: Lookup, folds: int) -> DataFrame:
    """Weight each feature by its squared IDF across centroids and its sublinear frequency within the centroid."""
    is_branded = "regexp_extract(description, '[a-z]+', 0) != regexp_extract(concept_name, '[a-z]+', 0)"
    max_centroids = 2 * substances.measured["row_count"] + 1
    counts = checkpoint(
        substances.join(repartition_by_row_count(examples, "description"), ["vtmid"])
        .selectExpr(
            "vtmid", "fold", f"{is_branded} AS branded", f"{_FEATURES} AS features"
        )
        .selectExpr("*", "explode_outer(features) AS feature")
        .groupBy("feature", "vtmid", "branded")
        .agg(
            F.expr(
                f"array({', '.join(f'count_if(fold != {n})' for n in range(folds + 1))}) AS per_model"
            ),
            F.expr("bool_or(fold < 0) AS in_a_name"),
        )
        .selectExpr("* EXCEPT (per_model)", "posexplode(per_model) AS (model, uses)")
        .selectExpr("*", "max(uses) OVER (PARTITION BY model, feature) AS most_uses")
        .filter(
            f"uses > 0 AND (feature = '' OR in_a_name OR uses >= {_MIN_PLAUSIBLE_SHARE} * most_uses)"
        )
        .selectExpr("*", "count(1) OVER (PARTITION BY model, feature) AS centroids")
        .selectExpr("*", f"pow(ln({max_centroids} / centroids), 2) AS rarity")
    )
    centroids = Lookup(
        counts.groupBy(*_CENTROID).agg(
            F.expr("max(uses) AS examples"),
            F.expr(
                "sqrt(1 + sum(if(feature = '', 0, uses * ceil(rarity))) / max(uses)) AS norm"
            ),
        )
    )
    is_informative = f"feature != '' AND rarity >= {_MIN_INFORMATIVE_SHARE} * pow(ln({max_centroids}), 2)"
    informative = centroids.join(counts.filter(is_informative), _CENTROID)
    weight_sql = (
        f"ceil({_WEIGHT_SCALE} * sqrt(uses / examples) * rarity / norm) + 1 AS weight"
    )
    fallback = centroids.rows.groupBy("model").agg(
        F.expr("min_by(vtmid, struct(-examples, vtmid))")
    )
    return informative.selectExpr(*_CENTROID, "feature", weight_sql).union(
        fallback.selectExpr("*", "false", "''", "1L")
    )


def _predict(texts: DataFrame, weights: Lookup, model: str) -> DataFrame:
    """Select each text's top centroid. Confidence is its share of the squared votes, or 0 with no known features."""
    features = repartition_by_row_count(texts, "description").selectExpr(
        "*", f"{model} AS model", f"explode({_FEATURES}) AS feature"
    )
    return (
        weights.probe(features, ["model", "feature"])
        .groupBy("description", "vtmid", "branded")
        .agg(F.expr("sum(weight) AS votes"))
        .groupBy("description")
        .agg(
            F.expr("min_by(vtmid, struct(-votes, vtmid)) AS vtmid"),
            F.expr(
                "if(max(votes) = 1, 0, max(votes * votes) / sum(votes * votes)) AS confidence"
            ),
        )
    )
