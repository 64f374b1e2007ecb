"""Run matching as separate stages that exchange data through intermediate tables.

Use this instead of ``runs.run_batch`` to orchestrate the stages with a scheduler or to inspect the
intermediate tables. The outcomes are the same. Each stage writes its rejects immediately;
matches are published only at the end. A new run overwrites the intermediate tables.
"""

from pyspark.sql import DataFrame

from termlink.execution.joins import Lookup, null_safe_join
from termlink.execution.lineage import checkpoint, checkpoint_and_count
from termlink.execution.parallel import run_concurrently, repartition_by_row_count
from termlink.operators import queue
from termlink.operators.descriptions import get_validated_descriptions, preprocess
from termlink.operators.verdicts import UNDECIDED
from termlink.plans.matcher import Matcher, reconcile_outcomes
from termlink.plans.runs import (
    Deliveries,
    read_submission_rows,
    log_status,
    publish,
    add_audit_columns,
)
from termlink.sources.schemas import DESCRIPTION_KEY, VERDICT_COLUMNS
from termlink.sources.store import Store
from termlink.version import VERSION

_KEY_SCHEMA = "description string, form_in_text string"


class StagedRun:
    """Call ``preprocess``, ``exact``, ``entity``, ``fuzzy`` and ``publish`` in order, from any process.

    Each stage before ``publish`` returns one result row per input description.
    """

    def __init__(
        self, store: Store, matcher: Matcher, run_id: str, version: str = VERSION
    ):
        self._store = store
        self._matcher = matcher
        self._run_id = run_id
        self._version = version
        self.prepared = store.working_table(
            "stage_prepared", f"{_KEY_SCHEMA}, base_text string, match_text string"
        )
        self.unmatched = store.working_table(
            "stage_unmatched", f"{_KEY_SCHEMA}, match_text string"
        )
        self.candidates = store.working_table(
            "stage_candidates",
            f"{_KEY_SCHEMA}, match_text string, id_level string, concept_id string, term string",
        )
        self.matches = store.working_table(
            "stage_matches",
            f"{_KEY_SCHEMA}, match_id string, id_level string, match_level string",
        )

    @classmethod
    def start(
        cls,
        store: Store,
        matcher: Matcher,
        submissions: DataFrame,
        version: str = VERSION,
    ) -> "StagedRun":
        """Log ``submissions`` as running and create a run with the next run ID."""
        matcher.check_dictionary()
        log_status(store, submissions, queue.RUNNING_FINAL)
        return cls(store, matcher, store.next_run_id(), version)

    def preprocess(self, rows: DataFrame) -> DataFrame:
        """Normalise the descriptions in adapted ``rows`` that are not yet stored, and reject blocked ones."""
        results = checkpoint(
            preprocess(
                self._store.unseen(get_validated_descriptions(rows)),
                self._matcher.dictionary,
            )
        )
        self._together(
            lambda: self.prepared.replace(
                results.filter("reason IS NULL").select(self.prepared.schema.names)
            ),
            lambda: self._store_rejects(results),
        )
        return results.select(*self.prepared.schema.names, "reason")

    def exact(self) -> DataFrame:
        results = checkpoint(
            self._matcher.exact.match_descriptions(self.prepared.read())
        )
        output = results.select(self.matches.schema.names)
        self._together(
            lambda: self.matches.replace(output.filter("match_id IS NOT NULL")),
            lambda: self.unmatched.replace(
                results.filter("match_id IS NULL").select(self.unmatched.schema.names)
            ),
        )
        return output

    def entity(self) -> DataFrame:
        """Run entity matching and store each undecided description's candidates, or one null candidate if none."""
        entity_matcher = self._matcher.entities
        descriptions = self.unmatched.read()
        verdict_lookup = Lookup(
            entity_matcher.decide(descriptions.select("match_text").distinct())
        )
        results = verdict_lookup.join(descriptions, ["match_text"])
        undecided = results.filter(UNDECIDED).select(self.unmatched.schema.names)
        candidates = Lookup(
            entity_matcher.candidates(verdict_lookup.rows.filter(UNDECIDED))
        ).join(undecided, ["match_text"], "left")
        self._together(
            lambda: self.candidates.replace(
                candidates.select(self.candidates.schema.names)
            ),
            lambda: self._store_matches(results),
            lambda: self._store_rejects(results),
        )
        counts = (
            self.candidates.read()
            .groupBy(*DESCRIPTION_KEY)
            .agg({"concept_id": "count"})
        )
        counts = counts.toDF(*DESCRIPTION_KEY, "candidate_count")
        return null_safe_join(
            results.select(*DESCRIPTION_KEY, *VERDICT_COLUMNS),
            counts,
            DESCRIPTION_KEY,
            "left",
        )

    def fuzzy(self) -> DataFrame:
        """Run fuzzy matching on the remaining descriptions, raising if the row counts do not reconcile."""
        stored_candidates = self.candidates.read()
        descriptions, count = checkpoint_and_count(
            stored_candidates.select(self.unmatched.schema.names).distinct()
        )
        candidates = repartition_by_row_count(
            stored_candidates.filter("concept_id IS NOT NULL")
            .drop(*DESCRIPTION_KEY)
            .distinct(),
            "match_text",
        )
        verdicts = self._matcher.decide_by_similarity(
            descriptions.select("match_text").distinct(), candidates
        )
        results = Lookup(verdicts).join(descriptions, ["match_text"])
        results = reconcile_outcomes(
            results.select(*DESCRIPTION_KEY, *VERDICT_COLUMNS), count
        )
        self._together(
            lambda: self._store_matches(results), lambda: self._store_rejects(results)
        )
        return results

    def publish(self, submissions: DataFrame) -> None:
        """Apply roll-ups and reviews to the run's matches, store them and only then log success for ``submissions``."""
        self._matcher.check_dictionary()
        matches = self.matches.read().selectExpr("*", "CAST(NULL AS string) AS reason")
        outcomes = checkpoint(
            self._matcher.finalise(matches, self._store.reviews.read())
        )
        publish(outcomes, self._store, self._run_id, self._version)
        log_status(self._store, submissions, queue.SUCCESS)

    def _store_matches(self, results: DataFrame) -> None:
        matches = results.filter("match_id IS NOT NULL").select(
            self.matches.schema.names
        )
        self.matches.guarded_append(matches, DESCRIPTION_KEY)

    def _store_rejects(self, results: DataFrame) -> None:
        self._matcher.check_dictionary()
        self._store.finish_replacing()
        rejects = self._store.rejects
        rejects.guarded_append(
            add_audit_columns(
                results.filter("reason IS NOT NULL"), rejects, self._run_id
            ),
            DESCRIPTION_KEY,
        )

    def _together(self, *writes) -> None:
        run_concurrently(self._store.spark, *writes)


def resume_stalled(
    rows: Deliveries, store: Store, matcher: Matcher, version: str = VERSION
) -> None:
    """Complete all requests that an earlier run started but did not finish, using only the stored tables."""
    stalled, count = checkpoint_and_count(
        queue.stalled_submissions(store.requests.read(), store.responses.read())
    )
    if not count:
        return
    with matcher.warming_up(store.spark):
        run = StagedRun.start(store, matcher, stalled, version)
        run.preprocess(read_submission_rows(rows, stalled))
        run.exact()
        run.entity()
        run.fuzzy()
    run.publish(stalled)
