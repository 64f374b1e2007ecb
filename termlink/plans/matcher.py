"""The matching cascade: cheap, high-confidence steps run first, and later steps only process undecided rows."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
)
from termlink.execution.parallel import locked_cached_property, meanwhile
from termlink.operators import fuzzy
from termlink.operators.candidates import (
    choose_candidate,
    resolve_ties,
    select_top_candidates,
)
from termlink.operators.descriptions import preprocess
from termlink.operators.dictionary import Dictionary
from termlink.operators.entities import EntityMatcher
from termlink.operators.exact import ExactMatcher
from termlink.operators.ingredients import IngredientMatcher
from termlink.operators.reviews import reject_forbidden_matches
from termlink.operators.verdicts import DECIDED, UNDECIDED, first_verdict
from termlink.reports import dictionary_quality
from termlink.sources.schemas import DESCRIPTION_KEY, OUTCOME_COLUMNS, VERDICT_COLUMNS


class ReconciliationError(RuntimeError):
    """Raised when a run drops or duplicates descriptions, or leaves them undecided."""


def reconcile_outcomes(outcomes: DataFrame, description_count: int) -> DataFrame:
    """Checkpoint ``outcomes`` and raise unless the counts show exactly one match or reject per description."""
    outcomes, counts = checkpoint_and_measure(
        outcomes,
        total="count(1)",
        matches="count(match_id)",
        rejects="count_if(match_id IS NULL AND reason IS NOT NULL)",
    )
    if (
        not description_count
        == counts["total"]
        == counts["matches"] + counts["rejects"]
    ):
        raise ReconciliationError(
            f"{description_count} descriptions went in, but the outcomes are {counts}"
        )
    return outcomes


def with_text_verdicts(descriptions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Fill the verdict columns of undecided descriptions by joining ``verdicts`` on ``match_text``."""
    verdict_lookup = Lookup(
        verdicts.selectExpr(
            "match_text", f"struct({', '.join(VERDICT_COLUMNS)}) AS verdict"
        )
    )
    fill_exprs = {
        name: F.expr(f"if({UNDECIDED}, verdict.{name}, {name})")
        for name in VERDICT_COLUMNS
    }
    return (
        verdict_lookup.join(descriptions, ["match_text"], "left")
        .withColumns(fill_exprs)
        .drop("verdict")
    )


class Matcher:
    """Match descriptions against a single dictionary.

    Indexes are built lazily and cached, so reuse one matcher for all batches of a release.
    With ``stop_if_unfit``, runs fail before writing any outcome if valid concepts have duplicate names.
    """

    def __init__(self, dictionary: Dictionary, stop_if_unfit: bool = False):
        self.dictionary = dictionary
        self.rules = dictionary.rules
        self.stop_if_unfit = stop_if_unfit

    def check_dictionary(self) -> bool:
        """Return whether the dictionary is valid. If not, warn once, or raise on every call with ``stop_if_unfit``."""
        is_valid, error_message = self._checked
        if error_message:
            raise dictionary_quality.DictionaryValidationError(error_message)
        return is_valid

    @locked_cached_property
    def _checked(self) -> tuple[bool, str | None]:
        """The cached (is_valid, error_message) pair. The error is returned because exceptions are not cached."""
        try:
            return (
                dictionary_quality.check_dictionary(
                    self.duplicate_names, self.stop_if_unfit
                ),
                None,
            )
        except dictionary_quality.DictionaryValidationError as error:
            return False, str(error)

    @property
    def duplicate_names(self) -> DataFrame:
        return self._duplicates.rows

    @property
    def blocking_groups(self) -> int:
        """The number of ``duplicate_names`` groups that fail dictionary validation."""
        return self._duplicates.measured["blocking_groups"]

    @locked_cached_property
    def _duplicates(self) -> Lookup:
        return Lookup(
            dictionary_quality.duplicate_names(self.dictionary),
            blocking_groups="count_if(blocking)",
        )

    @locked_cached_property
    def exact(self) -> ExactMatcher:
        return ExactMatcher(self.dictionary)

    @locked_cached_property
    def entities(self) -> EntityMatcher:
        return EntityMatcher(self.dictionary)

    @locked_cached_property
    def names(self) -> fuzzy.NameMatcher:
        return fuzzy.NameMatcher(self.dictionary)

    @locked_cached_property
    def ingredients(self) -> IngredientMatcher:
        return IngredientMatcher(self.dictionary)

    def warming_up(self, spark: SparkSession) -> AbstractContextManager:
        """Return a context manager that builds all indexes concurrently instead of one by one on first use."""
        return meanwhile(
            spark,
            lambda: self.exact,
            lambda: self.entities,
            lambda: self.names,
            lambda: self.ingredients.neighbours.index,
            lambda: (
                self.dictionary.name_changes,
                self.dictionary.dose_forms,
                self.dictionary.stop_words,
            ),
        )

    def match(
        self, descriptions: DataFrame, reviews: DataFrame | None = None
    ) -> DataFrame:
        """Return one concept or reject reason per distinct (description, form_in_text), preserving other columns.

        Each description is matched independently, so results do not vary with batching.
        """
        with self.warming_up(descriptions.sparkSession):
            preprocessed = preprocess(descriptions, self.dictionary)
            exact_results, count = checkpoint_and_count(
                self.exact.match_descriptions(preprocessed, eligible="reason IS NULL")
            )
            undecided_texts = (
                exact_results.filter(UNDECIDED).select("match_text").distinct()
            )
            entity_results = checkpoint(self.entities.decide(undecided_texts))
            remaining_texts = entity_results.filter(UNDECIDED)
            fuzzy_results = self.decide_by_similarity(
                remaining_texts, self.entities.candidates(remaining_texts)
            )

        verdicts = (
            entity_results.filter(DECIDED)
            .select("match_text", *VERDICT_COLUMNS)
            .union(fuzzy_results)
        )
        outcomes = self.finalise(with_text_verdicts(exact_results, verdicts), reviews)
        passthrough_columns = [
            name for name in descriptions.columns if name not in DESCRIPTION_KEY
        ]
        return reconcile_outcomes(
            outcomes.select(*OUTCOME_COLUMNS, "match_text", *passthrough_columns), count
        )

    def choose(self, candidates: DataFrame) -> DataFrame:
        """Return the best concept, or an unresolved tie, for each text that has candidates."""
        return choose_candidate(
            resolve_ties(select_top_candidates(candidates), self.dictionary.hierarchy)
        )

    def decide_by_similarity(
        self, texts: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the first verdict from the five similarity steps for each distinct ``match_text``."""
        steps = (
            fuzzy.diluent_step,
            fuzzy.free_from_step,
            fuzzy.linked_step,
            fuzzy.dictionary_step,
        )
        non_keyword_candidates = candidates.filter(
            f"NOT {fuzzy.keyword_condition(self.rules)}"
        )
        evidence = self.names.evidence(
            texts, self.choose(non_keyword_candidates), in_order=True
        )
        name_results = checkpoint(
            first_verdict(evidence, *(step(self.rules) for step in steps))
        )
        return name_results.filter(DECIDED).union(
            self.ingredients.decide(name_results.filter(UNDECIDED))
        )

    def finalise(self, results: DataFrame, reviews: DataFrame | None) -> DataFrame:
        """Roll up ambiguously named supplier products, add ``match_term`` and reject matches forbidden by reviews."""
        rollup_lookup = self.dictionary.hierarchy.view(
            "id_level",
            "concept_id AS match_id",
            "reported_id",
            "reported_level",
            "match_term",
        )
        outcomes = (
            rollup_lookup.join(results, ["id_level", "match_id"], "left", costly=True)
            .withColumns(
                {
                    "match_id": F.expr("coalesce(reported_id, match_id)"),
                    "id_level": F.expr("coalesce(reported_level, id_level)"),
                }
            )
            .drop("reported_id", "reported_level")
        )
        return (
            outcomes if reviews is None else reject_forbidden_matches(outcomes, reviews)
        )
